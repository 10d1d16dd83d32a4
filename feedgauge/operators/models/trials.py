"""Convert experiment units to binomial observations for the rate models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from feedgauge.operators.experiments.units import to_cells
from feedgauge.session import materialize

# Floating-point sums vary slightly with summation order. Fitted values are rounded to this many
# decimal places to keep reruns reproducible.
FITTED_DIGITS = 10


def to_binomial_cells(units: DataFrame) -> DataFrame:
    """Aggregate units with at least one view into cells, capping likes at views.

    The result is small, but fitting evaluates every cell against many candidates, so it is
    repartitioned across all cores.
    """
    trials = units.filter(col("views") > 0).withColumn("likes", least("likes", "views"))
    num_partitions = units.sparkSession.sparkContext.defaultParallelism
    return materialize(to_cells(trials).repartition(num_partitions, "likes", "views"))
