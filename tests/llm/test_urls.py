"""Tests for URL verdicts against hand-written cases and brute-force rule matching."""

from __future__ import annotations

import random

import pytest

from feedgauge.llm.queries import URL_RULES
from feedgauge.llm.urls import apply_url_rules
from tests.support import assert_same_rows, get_physical_plan, rows_of

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"
LONG_HOST = "a." * 9000 + "net"
LONG_PATH = "/fr" + "/b" * 9000

# Synthetic URLs, each with its expected host, path and best-matching rule.
CASES = [
    ("https://Example.COM/en/a?x#y", "example.com", "/en/a", "example.com/en/"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://example.com", "example.com", "", None),
    ("http://example.com?to=/en/", "example.com", "", None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("x://net/es/\nhttp://example.com/", "net", "/es/\nhttp://example.com/", "net/es/"),
    ("http://É.example.net/fr", "É.example.net", "/fr", None),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/fr/"),
    ("file:///es/", "", "/es/", None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_longest_matching_rule_takes_precedence(frame):
    pages_df = frame([(i, case[0]) for i, case in enumerate(CASES)], PAGES_SCHEMA)
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES}
    result_df = apply_url_rules(pages_df, frame(URL_RULES, RULES_SCHEMA))
    expected = [
        (i, *case[1:], verdicts.get(case[3], "allow")) for i, case in enumerate(CASES)
    ]
    assert_same_rows(result_df, expected)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_handles_colliding_prefixes_and_many_rules_without_broadcasts(
    frame, no_broadcasts
):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]),
            default=None,
        )
        decision = (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )
        expected.append((page_id, host, path, *decision))
    pages_df = frame(
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(url_parts)],
        PAGES_SCHEMA,
    )
    assert_same_rows(
        apply_url_rules(pages_df, frame(rules, RULES_SCHEMA), "block", prefix_bytes=1),
        expected,
    )


def test_handles_ties_nulls_duplicates_and_column_collisions(frame):
    rules = [
        ("A.test", "/", "allow"),
        *[("a.test", "/", "block")] * 2,
        (None, "/", "block"),
    ]
    pages = [(i, "http://a.test/", "x", "y") for i in (1, 1, None)]
    result_df = apply_url_rules(
        frame(pages, f"{PAGES_SCHEMA}, host string, rule string"),
        frame(rules, RULES_SCHEMA),
    )
    assert_same_rows(
        result_df, [(i, "a.test", "/", "a.test/", "block") for i in (1, 1, None)]
    )


def test_handles_empty_inputs_and_rejects_malformed_rules(frame):
    pages_df = frame([(1, "http://a.test/")], PAGES_SCHEMA)
    assert (
        rows_of(
            apply_url_rules(frame([], PAGES_SCHEMA), frame(URL_RULES, RULES_SCHEMA))
        )
        == []
    )
    assert rows_of(apply_url_rules(pages_df, frame([], RULES_SCHEMA))) == [
        (1, "a.test", "/", None, "allow")
    ]
    with pytest.raises(ValueError, match="Not a URL rule"):
        apply_url_rules(pages_df, frame([("a.test", "en/", "block")], RULES_SCHEMA))
