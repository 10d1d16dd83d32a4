"""The Poisson bootstrap of a group's pooled click-through rate (Hanley and MacGibbon 2006)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile, try_divide

from feedgauge.operators.experiments.comparisons import (
    SIDES,
    when_side,
    rate_difference,
)
from feedgauge.operators.experiments.units import pooled_rate
from feedgauge.operators.replicates import CELLS_PER_BLOCK, Arrays, Blocks, Chunk

BOOTSTRAP_REPLICATES = 2000

_WEIGHTED_SCHEMA = {"weighted_likes": "bigint", "weighted_views": "bigint"}


def poisson_bootstrap(
    cells: DataFrame,
    seed: int,
    by: Sequence[str] = ("exp_group",),
    replicates: int = BOOTSTRAP_REPLICATES,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Compute likes, views and ``ctr`` per group and replicate, with Poisson(1) user weights.

    The weights of a cell's ``m`` users are sampled as a single Poisson(m) draw. This has exactly
    the distribution of their sum, and the cost scales with the number of cells instead of users.
    """
    return (
        Blocks.pack(cells, by, cells_per_block)
        .draw(_make_bootstrap_sampler, _WEIGHTED_SCHEMA, replicates, seed)
        .groupBy(*by, "replicate")
        .agg(*[F.sum(name).alias(name) for name in _WEIGHTED_SCHEMA])
        .withColumn("ctr", try_divide("weighted_likes", "weighted_views"))
    )


def observed_difference(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute both pooled rates and ``ctr_diff`` (b minus a) from cells with a ``side`` column."""
    rates = [
        pooled_rate(when_side(side, "users")).alias(f"ctr_{side}") for side in SIDES
    ]
    return cells.groupBy(*by).agg(*rates).select("*", rate_difference())


def compute_replicate_differences(
    replicates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute both rates and ``ctr_diff`` per bootstrap replicate; null if a side has no views."""
    rates = [F.max(when_side(side, "ctr")).alias(f"ctr_{side}") for side in SIDES]
    return (
        replicates.groupBy(*by, "replicate").agg(*rates).select("*", rate_difference())
    )


def percentile_interval_bounds(confidence: float = 0.95) -> list[Column]:
    """Aggregate :func:`compute_replicate_differences` into a ``ctr_diff`` percentile interval."""
    bounds = percentile("ctr_diff", [(1 - confidence) / 2, (1 + confidence) / 2])
    return [bounds[0].alias("diff_low"), bounds[1].alias("diff_high")]


def _make_bootstrap_sampler(cells: Arrays) -> Callable[[Chunk], Iterator[Arrays]]:
    def sample_chunk(chunk: Chunk) -> Iterator[Arrays]:
        weights = chunk.own_stream().poisson(
            cells["users"], (chunk.size, len(cells["users"]))
        )
        yield {
            f"weighted_{metric}": weights @ cells[metric]
            for metric in ("likes", "views")
        }

    return sample_chunk
