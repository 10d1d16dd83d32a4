"""Parquet output tables partitioned by a single column, with writes that are safe to retry."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count

from feedgauge.session import materialize, get_checkpoint_dir
from feedgauge.sources.schemas import Schema, SchemaError, enforce_schema, to_ddl
from feedgauge.sources.storage import StoragePath

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATA_FILE_GLOB = "[!_.]*"
_PARTITION_VALUE_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "string": ".+",
}


def create_parameter_table(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame of parameters with exact size statistics for join planning."""
    if not rows:
        return spark.createDataFrame([], to_ddl(schema)).limit(0)
    columns = {
        name: list(values) for name, values in zip(schema, zip(*rows), strict=True)
    }
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


@contextmanager
def temporary_table(rows: DataFrame, by: str | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in the checkpoint directory for the duration of the ``with`` block.

    Unlike a checkpoint, this supports column pruning and deterministic cleanup, which suits large
    intermediate results and long-running streams. Partition ``by`` a low-cardinality column to read
    each value's rows separately.
    """
    spark = rows.sparkSession
    checkpoint_dir = StoragePath(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.staging_folder() as name:
        rows.write.parquet(str(checkpoint_dir / name), mode="append", partitionBy=by)
        yield spark.read.schema(rows.schema).parquet(str(checkpoint_dir / name))


def validate_file_schemas(spark: SparkSession, path: str, schema: Schema) -> None:
    """Raise ``SchemaError`` unless every file under ``path`` has the declared columns and types.

    Spark reads a missing column as nulls, so files with an all-null column are checked individually.
    """
    try:
        df = spark.read.parquet(path, mergeSchema=True)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaError(
            f"The files of {path} disagree on the type of a column"
        ) from error
    enforce_schema(df, schema, path)
    non_null_counts = array(*map(count, schema)).alias("filled")
    counts_by_file = df.groupBy("_metadata.file_path").agg(non_null_counts)
    for file_path, _ in counts_by_file.filter(
        array_contains("filled", 0)
    ).toLocalIterator():
        enforce_schema(spark.read.parquet(unquote(file_path)), schema, file_path)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the ``partition`` column, usually a date.

    Partition values are dates, integers or simple strings. Concurrent writers are not supported.
    Writes split large partitions across tasks; with ``small_partitions``, partitions are instead
    written in parallel as one file each.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition: str = "event_date"
    small_partitions: bool = False

    def create(self) -> PartitionedTable:
        """Create the table if it is missing; otherwise validate its layout and latest partition."""
        root = StoragePath(self.spark, self.path)
        if root.holds_plain_files():
            raise SchemaError(
                f"{self.path} is not divided into folders by {self.partition}"
            )
        root.make_folder()
        if latest_partition := root.last_match("*=*"):
            column, _, value = latest_partition.partition("=")
            pattern = _PARTITION_VALUE_PATTERNS[self.schema[self.partition]]
            if column != self.partition or not re.fullmatch(
                f"{pattern}|{_NULL_PARTITION}", value
            ):
                raise SchemaError(
                    f"{self.path} holds {latest_partition}, not folders by {self.partition}"
                )
            # An interrupted truncation can leave the partition without a data file.
            if (root / latest_partition).last_match(_DATA_FILE_GLOB):
                partition_df = self.spark.read.parquet(str(root / latest_partition))
                enforce_schema(partition_df, self._stored_columns(), self.path)
        return self

    def verify(self) -> PartitionedTable:
        """Validate the schema of every data file. This requires a full table scan."""
        if StoragePath(self.spark, self.path).last_match(f"*=*/{_DATA_FILE_GLOB}"):
            validate_file_schemas(self.spark, self.path, self._stored_columns())
        return self

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist.

        With ``partitions``, only their directories are listed, so the cost does not grow with the
        table's history.
        """
        root = StoragePath(self.spark, self.path)
        paths = (
            [root]
            if partitions is None
            else [root / self._folder(p) for p in partitions]
        )
        existing_paths = [str(path) for path in paths if path.exists()]
        if not existing_paths:
            return create_parameter_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_paths).select(*self.schema)

    def read_newest(self) -> DataFrame:
        """Read the partition with the highest partition value."""
        df = self.read()
        return df.filter(col(self.partition) == df.agg(F.max(self.partition)).scalar())

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition).distinct().collect()]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        New files are committed only after all of them are written. The operation is idempotent.
        """
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite")

    def replace_partition(self, value: Any, rows: DataFrame) -> None:
        """Overwrite one partition with ``rows``, truncating it if ``rows`` is empty.

        All rows must belong to that partition.
        """
        partition_dir = StoragePath(self.spark, self.path) / self._folder(value)
        if partition_dir.exists() and (rows := materialize(rows)).isEmpty():
            self.write_empty(value)
        else:
            self.replace(rows)

    def write_empty(self, value: Any) -> None:
        """Overwrite one partition with an empty Parquet file that preserves the schema."""
        empty_df = create_parameter_table(self.spark, [], self._stored_columns())
        empty_df.write.parquet(f"{self.path}/{self._folder(value)}", mode="overwrite")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without modifying existing files. A retry writes duplicates."""
        self._writer(rows).parquet(self.path, mode="append")

    def append_missing(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        partitions: Sequence[Any] | None = None,
    ) -> DataFrame:
        """Append rows whose key is not in the table, and return the affected partitions' contents.

        This is idempotent, so a retry completes a partial write. ``key_columns`` must be non-null
        and must determine the partition. Unless ``partitions`` is given, ``rows`` is evaluated
        twice, so pass a checkpoint or a :func:`temporary_table`.
        """
        partitions = self.partitions_of(rows) if partitions is None else partitions
        if partitions:
            self.append(
                rows.join(self.read(partitions), list(key_columns), "left_anti")
            )
        return self.read(partitions)

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as ``name``."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(self.schema)}) USING parquet"
            f" PARTITIONED BY (`{self.partition}`) LOCATION :path",
            args={"name": name, "path": self.path},
        )
        self.spark.catalog.recoverPartitions(name)

    def _stored_columns(self) -> Schema:
        return {
            name: dtype for name, dtype in self.schema.items() if name != self.partition
        }

    def _folder(self, value: Any) -> str:
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = enforce_schema(rows, self.schema, f"Rows for {self.path}")
        if self.small_partitions:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition
            )
        else:
            rows = rows.hint("rebalance", self.partition)
        return rows.write.partitionBy(self.partition)
