"""Helpers for passing Arrow data to NumPy code in chunks sized independently of Spark's batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.llm import runs

# Small enough that a chunk's per-character or per-word arrays fit in the CPU cache.
CHUNK_BYTES = 2**19

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 256

Columns = Mapping[str, np.ndarray | pa.Array | list]


def share[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size value with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))


def iter_chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes. Rows are never split, so a chunk can be larger."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy() + _ROW_BYTES
    bounds = runs.find_group_bounds(runs.lengths_to_bounds(lengths)[:-1] // size)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def apply_text_udf(
    func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to ``inputs`` chunk by chunk in an Arrow UDF and return a struct column.

    The first input must be the text column, which determines the chunk boundaries.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(*arrays: pa.Array) -> pa.Array:
        _release_memory()
        results = (
            func(*[array[chunk] for array in arrays])
            for chunk in iter_chunks(arrays[0])
        )
        return pa.concat_batches(
            [_to_record_batch(r, arrow_schema) for r in results]
        ).to_struct_array()

    return arrow_udf(run, schema)(*inputs)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the column mappings it yields to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(run, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_by: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``df`` in chunks of about ``size`` bytes of the ``chunk_by`` column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in iter_chunks(batch[chunk_by], size)
            )
            _release_memory()

    return map_batches(df, run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group boundaries with each batch.

    Unlike ``applyInArrow``, this has no per-group overhead, which matters when most groups have one
    row. The caller must ensure that group sizes are bounded and keys are not null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys
            ]
            group_starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
            pending = [batch[group_starts[-1] :]]
            if len(group_starts) > 1:
                yield func(batch[: group_starts[-1]], group_starts)
        for batch in pending:
            yield func(batch, np.array([0, batch.num_rows]))

    return map_batches(df.repartition(*keys).sortWithinPartitions(*keys), run, schema)


class _CodeShippingWrapper:
    """Wrapper that serializes a value with cloudpickle and unpickles as the unwrapped value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _release_memory() -> None:
    """Release unused memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)
