"""Synthetic test texts and reference implementations of shared processing steps."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence

# Synthetic edge cases: null, blank, unusual whitespace, multiple scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  One TWO\tthree \n",
    "ÉCOLE\u00a0été İstanbul ΟΔΟΣ e\u0301 \u0301",
    "日本語のテキスト 🙂🙂 \x00 \x1c\x85",
    "12 34 !!! ???",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def generate_prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha be or an ith"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 7, 6, 2])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(words).strip()


def find_connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the minimum ID in each node's connected component. ``has_edge`` takes node indices."""
    component_ids, unvisited = list(ids), set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        min_id = min(ids[node] for node in component)
        for node in component:
            component_ids[node] = min_id
    return component_ids
