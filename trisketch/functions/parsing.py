"""Strict parsing of text lines into 64-bit integers.

A valid integer is an optional sign followed by ASCII digits, optionally padded with spaces or tabs.
Spark's cast is more lenient about whitespace, so each field is validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[ \t]*+[+-]?[0-9]++[ \t]*+"
_ITEM_LINE = rf"\A{_INTEGER}\z"
_EDGE_LINE = rf"\A{_INTEGER},{_INTEGER}(?:,|\z)"
_BLANK_LINE = r"\A[ \t]*+\z"


def parse_item(line: Column) -> Column:
    """Parse a line as a single integer, returning null if it is invalid."""
    return F.when(line.rlike(_ITEM_LINE), line.try_cast("bigint"))


def parse_edge(line: Column) -> Column:
    """Parse the first two comma-separated fields as ``struct(src, dst)``, ignoring extra fields.

    The struct is null unless both fields match the integer pattern. A field that overflows is null.
    """
    src = F.substring_index(line, ",", 1)
    dst = F.substring_index(F.substring_index(line, ",", 2), ",", -1)
    edge = F.struct(
        src.try_cast("bigint").alias("src"), dst.try_cast("bigint").alias("dst")
    )
    return F.when(line.rlike(_EDGE_LINE), edge)


def edge_line_error(line: Column, edge: Column) -> Column:
    """Return the error code for ``line`` given its parsed ``edge``, or null if it is valid."""
    return (
        F.when(edge["src"].isNotNull() & edge["dst"].isNotNull(), None)
        .when(edge.isNotNull(), "out_of_range")
        .when(line.rlike(_BLANK_LINE), "blank")
        .when(line.contains(","), "not_integer")
        .otherwise("short")
    )


def floor_to_item(value: Column) -> Column:
    """Floor a floating-point value, returning null if it is non-finite or overflows 64 bits."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), F.floor(value))
