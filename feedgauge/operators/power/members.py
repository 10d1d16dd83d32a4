"""Row-level simulation of experiment arms: sample members, apply the treatment, and draw likes.

These operators return DataFrames that can be inspected or passed to any statistical test. Each draw
is a hash of the seed and the row's key, so results do not depend on input order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from feedgauge.functions.draws import binomial, random_key, uniform
from feedgauge.functions.metrics import clamp, total
from feedgauge.operators.experiments.units import MIN_ACTIVE_VIEWS
from feedgauge.operators.joins import skew_aware_join
from feedgauge.operators.ordering import with_running_count
from feedgauge.operators.power.history import Pools

MEMBER_KEYS = ["replicate", "draw"]

_MEMBERS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class Uplift:
    """The planned treatment effect on users with at least ``min_views`` views.

    With probability ``chance`` such a user gains ``views`` views, and that gain is doubled with
    probability ``double_chance``.
    """

    views: int = 1
    min_views: int = MIN_ACTIVE_VIEWS
    chance: float = 0.9
    double_chance: float = 0.5

    def __post_init__(self) -> None:
        if self.views < 0 or not (
            0 <= self.chance <= 1 and 0 <= self.double_chance <= 1
        ):
            raise ValueError(
                f"{self} needs a gain of 0 or more and chances from 0 to 1"
            )

    def gains(self) -> list[tuple[int, float]]:
        """Return the possible ``(gain, probability)`` pairs for an eligible user."""
        return [
            (0, 1 - self.chance),
            (self.views, self.chance * (1 - self.double_chance)),
            (2 * self.views, self.chance * self.double_chance),
        ]


PLANNED_UPLIFT = Uplift()


def resample_members(
    pools: Pools, replicates: int, seed: int, size: int | None = None
) -> DataFrame:
    """Sample ``size`` members per replicate, defaulting to the user count of the views pool.

    ``views`` and ``ctr`` are sampled independently and with replacement. Returns no rows if either
    pool is empty.
    """
    spark = pools.views.sparkSession
    if size is None:
        size = pools.views.agg(total("users")).first()[0]
    num_rows = replicates * size
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MEMBERS_PER_TASK)
    )
    members = spark.range(0, num_rows, 1, num_partitions).select(
        (col("id") % replicates + 1).cast("int").alias("replicate"),
        (call_function("div", col("id"), lit(replicates)) + 1).alias("draw"),
    )
    members = _sample_from_pool(members, pools.views, "views", seed)
    return _sample_from_pool(members, pools.rates, "ctr", seed)


def with_extra_views(
    members: DataFrame, keys: Sequence[str], seed: int, uplift: Uplift = PLANNED_UPLIFT
) -> DataFrame:
    """Add ``extra_views``, the simulated treatment effect for each row identified by ``keys``."""
    uniform_draw = uniform(random_key(seed, "uplift", *keys))
    gain = (
        when((col("views") < uplift.min_views) | (uniform_draw >= uplift.chance), 0)
        .when(uniform_draw < uplift.chance * uplift.double_chance, 2 * uplift.views)
        .otherwise(uplift.views)
    )
    return members.withColumn("extra_views", gain)


def with_drawn_likes(members: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Add ``drawn_likes``, sampled from Binomial(views, ``ctr``), including any extra views."""
    views = col("views") + (
        col("extra_views") if "extra_views" in members.columns else 0
    )
    binomial_args = {
        "_trials": views,
        "_chance": col("ctr"),
        "_key": random_key(seed, "likes", *keys),
    }
    likes = binomial(*map(col, binomial_args))
    return (
        members.withColumns(binomial_args)
        .withColumn("drawn_likes", likes)
        .drop(*binomial_args)
    )


def apply_treatment(
    users: DataFrame, seed: int, uplift: Uplift = PLANNED_UPLIFT
) -> DataFrame:
    """Apply the treatment to real users, using each user's CTR (capped at 1, or 0 if no views)."""
    members = users.select("user_id", "views", clamp(col("ctr"), 0.0, 1.0).alias("ctr"))
    return with_drawn_likes(
        with_extra_views(members, ["user_id"], seed, uplift), ["user_id"], seed
    )


def _sample_from_pool(
    members: DataFrame, pool: DataFrame, value_col: str, seed: int
) -> DataFrame:
    """Assign each member the value at a random position in the sorted pool.

    Looking up the value whose range contains a position would need a range join. Bucketing the
    positions into as many equal-width slots as there are values makes it an equi-join with about
    two candidates per member and balanced join keys (the guide table of Chen and Asau 1974).
    """
    num_values, num_users = pool.agg(count("*"), total("users")).first()
    slot_width = math.ceil(num_users / num_values) if num_values else 1
    first_pos = col("below")
    last_pos = col("below") + col("users") - 1
    guide_table = with_running_count(pool, value_col).withColumn(
        "slot",
        explode(sequence(floor(first_pos / slot_width), floor(last_pos / slot_width))),
    )
    bucketed = members.withColumn(
        "position",
        pmod(random_key(seed, value_col, *MEMBER_KEYS), lit(max(num_users, 1))),
    ).withColumn("slot", floor(col("position") / slot_width))
    matched = skew_aware_join(bucketed, guide_table, ["slot"]).filter(
        col("position").between(first_pos, last_pos)
    )
    return matched.select(*members.columns, value_col)
