"""Number, list and template formatting for messages."""

from __future__ import annotations

import math
from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat_ws,
    isnan,
    lit,
    rint,
    sort_array,
    when,
)


def round_scaled(value: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places, using floating-point scaling.

    This matches NumPy, so reports agree with analysts' notebooks: 0.575 rounds to 0.57, whereas
    ``bround`` rounds the decimal representation and gives 0.58.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale


def format_decimal(value: Column, pattern: str) -> Column:
    """Format a number with a pattern like ``0.0#``; ``inf`` for infinity, ``nan`` for null/NaN."""
    return (
        when(value.isNull() | isnan(value), "nan")
        .when(value == math.inf, "inf")
        .otherwise(call_function("format_number", value, lit(pattern)))
    )


def format_sorted_list(values: Column) -> Column:
    """Format an array as a comma-separated string in ascending order."""
    return array_join(sort_array(values).cast("array<string>"), ", ")


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Fill each ``{name}`` placeholder from ``values``. Escape literal braces by doubling them."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            if name not in values:
                raise ValueError(
                    f"The wording has {{{name}}}; it may use {', '.join(values)}"
                )
            parts.append(values[name].cast("string"))
    return concat_ws("", *parts)
