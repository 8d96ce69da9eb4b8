"""Medians of short arrays and overflow-safe products. Arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(array: str) -> Column:
    """Return a non-empty array's median as a double, averaging the middle two for even sizes."""
    lower, upper = _middle_two(array)
    return F.expr(f"(double({lower}) + double({upper})) / 2")


def array_median_floor(array: str) -> Column:
    """Return the floored median of a non-empty array of counts, using integer arithmetic."""
    lower, upper = _middle_two(array)
    return F.expr(f"({lower} + {upper}) div 2")


def decimal_product(left: str, right: str) -> Column:
    """Multiply exactly as ``DECIMAL(38, 0)``; a 64-bit square overflows near three billion."""
    return F.expr(f"cast({left} AS decimal(19, 0)) * cast({right} AS decimal(19, 0))")


def decimal_square(value: str) -> Column:
    """Return the exact square of a 64-bit integer."""
    return decimal_product(value, value)


def normalized_moment(sum_squares: str, total: str) -> Column:
    """Return ``sum_squares / total ** 2`` as a double, or null if the total is 0."""
    return F.expr(
        f"try_divide(double({sum_squares}), double({total}) * double({total}))"
    )


def _middle_two(array: str) -> tuple[str, str]:
    ordered = f"sort_array({array})"
    size = f"size({array})"
    return (
        f"get({ordered}, int(({size} - 1) div 2))",
        f"get({ordered}, int({size} div 2))",
    )
