"""Input table schemas and schema validation.

A schema is an ordered mapping of column names to Spark SQL types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

FEED_FIELDS: Schema = {
    "user_id": "bigint",
    "time": "timestamp_ntz",
    "action": "string",
    "exp_group": "int",
    "gender": "int",
    "age": "int",
    "os": "string",
}
FEED_SCHEMA: Schema = {**FEED_FIELDS, "loaded_at": "timestamp_ntz"}
MESSAGE_FIELDS: Schema = {
    "user_id": "bigint",
    "receiver_id": "bigint",
    "time": "timestamp_ntz",
    "os": "string",
}
MESSAGES_SCHEMA: Schema = {**MESSAGE_FIELDS, "loaded_at": "timestamp_ntz"}
DUMP_LINES_SCHEMA: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "line": "string",
}
BASELINES_SCHEMA: Schema = {
    "check_id": "bigint",
    "os": "string",
    "metric": "string",
    "mean": "double",
    "sd": "double",
    "channel": "string",
}
PLANS_SCHEMA: Schema = {
    "plan_id": "bigint",
    "start_date": "date",
    "end_date": "date",
    "group_a": "int",
    "group_b": "int",
    "control_group": "int",
}
SUMMARY_KEY_SCHEMA: Schema = {
    "event_date": "date",
    "dimension": "string",
    "dimension_value": "string",
}
SUMMARY_TOTALS_SCHEMA: Schema = {
    "views": "bigint",
    "likes": "bigint",
    "messages_received": "bigint",
    "messages_sent": "bigint",
    "users_received": "bigint",
    "users_sent": "bigint",
}
SUMMARY_SCHEMA: Schema = {**SUMMARY_KEY_SCHEMA, **SUMMARY_TOTALS_SCHEMA}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def enforce_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Validate ``df`` and select the declared columns in order, dropping any others.

    Passing the schema to the reader instead would silently fill a missing column with nulls and
    produce zeros in reports.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{source_name}: {'; '.join(mismatches)}")
    return df.select(*schema)
