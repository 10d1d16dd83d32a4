"""Parse tab-separated feed dumps into typed columns.

Spark's CSV reader is too permissive for this: it trims, unquotes and accepts ``+7`` or a date
without a time. Here a line is marked invalid unless every field matches its format exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    get,
    isnull,
    lit,
    size,
    split,
    when,
)

from feedgauge.sources.schemas import FEED_FIELDS

OK = "ok"
HEADER = "header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
INVALID_STATUSES = (BAD_SHAPE, BAD_VALUE)

NULL_MARKER = r"\N"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def is_header() -> Column:
    """Return whether ``line`` consists of exactly the field names."""
    return col("line") == "\t".join(FEED_FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each line, plus a ``reason`` if invalid or the parsed fields if valid."""
    fields = col("_fields")
    raw_values = {
        name: get(fields, position) for position, name in enumerate(FEED_FIELDS)
    }
    invalid_fields = [
        when(isnull(name) & (raw_values[name] != NULL_MARKER), name)
        for name in FEED_FIELDS
    ]
    status = (
        when(is_header(), HEADER)
        .when(size(fields) != len(FEED_FIELDS), BAD_SHAPE)
        .when(col("_misfits") != "", BAD_VALUE)
        .otherwise(OK)
    )
    bad_shape_reason = format_string(
        f"%d fields instead of {len(FEED_FIELDS)}", size(fields)
    )
    bad_value_reason = concat(lit("unreadable "), col("_misfits"))
    reason = when(col("status") == BAD_SHAPE, bad_shape_reason).when(
        col("status") == BAD_VALUE, bad_value_reason
    )
    return (
        lines.withColumn("_fields", split("line", "\t"))
        .withColumns(
            {
                name: _try_cast_field(raw_values[name], data_type)
                for name, data_type in FEED_FIELDS.items()
            }
        )
        .withColumn("_misfits", concat_ws(", ", *invalid_fields))
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            reason.alias("reason"),
            *[when(col("status") == OK, col(name)).alias(name) for name in FEED_FIELDS],
        )
    )


def _try_cast_field(raw_value: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null for the null marker or an invalid value."""
    if data_type == "string":
        return when(raw_value != NULL_MARKER, raw_value)
    return when(
        raw_value.rlike(_TYPE_PATTERNS[data_type]), raw_value.try_cast(data_type)
    )
