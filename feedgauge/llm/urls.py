"""Allowing and blocking URLs by hashed host-suffix and path-prefix expressions.

A rule is a host and a path, written as one expression such as ``example.com/en/``. Each URL is
expanded into the expressions that could be rules. Those are joined to the rules on the first bytes
of their SHA-256, a list that stays small for millions of rules, and only the hits go on to have
their full digests confirmed and their precedence settled. It all runs in built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from feedgauge.llm.frames import join_aggregate, checkpoint_and_cleanup
from feedgauge.operators.joins import skew_aware_join

VERDICTS = ("allow", "block")


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """The host after the first ``://``, with A-Z lower-cased, and the path up to ``?`` or ``#``.

    Nothing else is made canonical: a port or a login is part of the host. Both are empty for a null
    URL and for one without ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Each row's id, ``host``, ``path``, the ``rule`` that decides it and the ``verdict``.

    ``rules`` have a ``host``, a ``path`` that starts with a slash and a ``verdict``. One fits its
    host and all subdomains if the URL's path starts with its own. The longest expression wins, then
    the longest host, then ``block``. Without a fit, as for a null URL, the rule is null and the
    verdict is the ``default``. Rules with a null are ignored; other malformed ones are refused.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"The default must be one of {VERDICTS}, and prefix_bytes from 1 to 7"
        )
    rules = checkpoint_and_cleanup(_hash_rules(rules))
    prefix = (
        conv(substring("digest", 1, 2 * prefix_bytes), 16, 10)
        .cast("long")
        .alias("prefix")
    )
    located = pages.select(col(id_col).alias("id"), *parse_host_and_path(url_col))

    expressions = _hash_url_expressions(located, rules).select("*", prefix)
    hits = skew_aware_join(expressions, rules.select(prefix).distinct(), ["prefix"])
    winners = (
        skew_aware_join(hits, rules.select("digest", "claim"), ["digest"])
        .groupBy("host", "path")
        .agg(F.max("claim").alias("claim"))
    )
    return join_aggregate(located, winners, ["host", "path"], "left").select(
        col("id").alias(id_col),
        "host",
        "path",
        "claim.rule",
        coalesce("claim.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash_rules(rules: DataFrame) -> DataFrame:
    """One row per distinct rule. Of the rules that fit a URL, the greatest ``claim`` wins."""
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"), "path", "verdict"
    ).dropna()
    well_formed = col("path").startswith("/") & col("verdict").isin(*VERDICTS)
    if malformed := rules.filter(~well_formed | col("host").contains("/")).first():
        raise ValueError(f"Not a URL rule: {malformed}")
    rule = concat("host", "path").alias("rule")
    return rules.distinct().select(
        sha2(rule, 256).alias("digest"),
        struct(F.length(rule), F.length("host"), "verdict", rule).alias("claim"),
        size(split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        col("path").endswith("/").alias("is_folder"),
    )


def _hash_url_expressions(located: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``digest`` of every expression of a ``host`` and ``path`` that has some rule's shape.

    So a URL's expressions are bounded by the longest rule, however long the URL is.
    """
    labels, folder_lengths, other_lengths = (
        lit(sorted(numbers)).cast("array<int>")
        for numbers in rules.agg(
            collect_set("labels"),
            collect_set(when(col("is_folder"), col("path_length"))),
            collect_set(when(~col("is_folder"), col("path_length"))),
        ).first()
    )
    host, path = split("host", r"\."), col("path")
    suffixes = transform(
        F.filter(labels, lambda count: count <= size(host)),
        lambda count: array_join(F.slice(host, -count, count), "."),
    )
    lengths = array_union(
        F.filter(folder_lengths, lambda length: substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    return (
        located.select("host", "path", explode(lengths).alias("length"))
        .withColumn("suffix", explode(suffixes))
        .withColumn("digest", sha2(concat("suffix", left(path, col("length"))), 256))
        .select("host", "path", "digest")
    )
