"""Truncate timestamps to UTC days and hours, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of the named timestamp column."""
    midnight = _round_down(timestamp_col, _DAY_MICROS)
    return F.expr(f"date_from_unix_date(int({midnight} div {_DAY_MICROS}))")


def utc_hour(timestamp_col: str) -> Column:
    """Truncate the named timestamp column to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_round_down(timestamp_col, _HOUR_MICROS)})")


def _round_down(timestamp_col: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {unit_micros}))"
