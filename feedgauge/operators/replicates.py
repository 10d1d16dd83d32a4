"""Distributed resampling.

Users with identical metric values are interchangeable, so resampling runs on *cells*: one row per
distinct set of values with its count of ``users``. Cells are packed into blocks of bounded size,
tasks draw a block's partial sums for a chunk of replicates with NumPy, and the caller aggregates
the partial sums in Spark.

Every block and chunk has its own random stream, derived from the seed and the block's identity.
Results are therefore deterministic across task retries, cluster sizes and input orderings.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from feedgauge.session import materialize
from feedgauge.sources.schemas import Schema, to_ddl

# A task holds the draws for one block and one chunk in memory at a time, about 16 MB.
CELLS_PER_BLOCK = 8192
REPLICATES_PER_CHUNK = 250


@dataclass(frozen=True)
class Chunk:
    """A batch of consecutive replicates for one block."""

    size: int
    block: int
    entropy: tuple[int, ...]

    def own_stream(self) -> np.random.Generator:
        """Return a random generator independent of those of all other blocks and chunks."""
        return np.random.default_rng([*self.entropy, self.block + 1])

    def common_stream(self) -> np.random.Generator:
        """Return a random generator for this chunk, seeded the same in all blocks of the sample."""
        return np.random.default_rng([*self.entropy, 0])


Arrays = Mapping[str, np.ndarray]

# Takes a block's cells and returns a function that draws one chunk. That function yields one or
# more sets of columns, each with one value per replicate of the chunk.
Sampler = Callable[[Arrays], Callable[[Chunk], Iterator[Arrays]]]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors need not install the library."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@dataclass(frozen=True)
class Blocks:
    """Each sample's cells, packed into one array row per block. A sample is one ``by`` group."""

    rows: DataFrame
    by: Sequence[str]
    samples: int
    per_sample: int

    @classmethod
    def pack(
        cls,
        cells: DataFrame,
        by: Sequence[str] = (),
        cells_per_block: int = CELLS_PER_BLOCK,
    ) -> Blocks:
        """Hash-partition ``cells`` into as many blocks as the largest sample needs."""
        cells = materialize(cells)
        sample_stats = (
            cells.groupBy(*by).count().agg(count("*"), F.max("count")).first()
        )
        blocks_per_sample = max(1, math.ceil((sample_stats[1] or 0) / cells_per_block))
        value_cols = [name for name in cells.columns if name not in by]
        packed = cells.groupBy(
            *by, pmod(xxhash64(*value_cols), blocks_per_sample).alias("block")
        ).agg(
            sort_array(collect_list(struct(*value_cols))).alias("cells"),
            F.sum("users").alias("users"),
        )
        return cls(packed, by, max(1, sample_stats[0]), blocks_per_sample)

    def draw(
        self, sampler: Sampler, schema: Schema, replicates: int, seed: int
    ) -> DataFrame:
        """Draw per-block partial results: ``by``, 1-based ``replicate`` and ``schema`` columns."""
        if replicates < 1:
            raise ValueError("At least one replicate is needed")
        by = list(self.by)
        num_blocks = self.samples * self.per_sample
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_lanes = min(
            math.ceil(parallelism / num_blocks),
            math.ceil(replicates / REPLICATES_PER_CHUNK),
        )

        def draw_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(batch.num_rows):
                    row = {name: batch[name][index] for name in batch.schema.names}
                    yield from _draw_lane(row, by, sampler, num_lanes, replicates)

        register_module_by_value(__name__)
        register_module_by_value(sampler.__module__)
        key_schema = {name: dtype for name, dtype in self.rows.dtypes if name in by}
        return (
            self.rows.withColumn("seed", xxhash64(lit(seed).cast("long"), *by))
            .withColumn("lane", explode(sequence(lit(0), lit(num_lanes - 1))))
            .repartition(min(num_blocks * num_lanes, 4 * parallelism))
            .mapInArrow(
                draw_partition, to_ddl({**key_schema, "replicate": "int", **schema})
            )
        )


def _draw_lane(
    row: Mapping[str, pa.Scalar],
    by: list[str],
    sampler: Sampler,
    num_lanes: int,
    replicates: int,
) -> Iterator[pa.RecordBatch]:
    """Draw every ``num_lanes``-th chunk of one block, starting at the row's ``lane`` offset."""
    cells = row["cells"].values
    draw_chunk = sampler(
        {field.name: cells.field(field.name).to_numpy() for field in cells.type}
    )
    seed, block, lane = (row[name].as_py() for name in ("seed", "block", "lane"))
    for chunk_start in range(1, replicates + 1, REPLICATES_PER_CHUNK)[lane::num_lanes]:
        chunk_size = min(REPLICATES_PER_CHUNK, replicates + 1 - chunk_start)
        key_arrays = {name: pa.repeat(row[name], chunk_size) for name in by}
        key_arrays["replicate"] = np.arange(
            chunk_start, chunk_start + chunk_size, dtype=np.int32
        )
        for result_arrays in draw_chunk(
            Chunk(chunk_size, block, (seed % 2**64, chunk_start))
        ):
            yield pa.record_batch({**key_arrays, **result_arrays})
