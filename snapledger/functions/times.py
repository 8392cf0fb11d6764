"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def time_bucket_expr(timestamp: str, minutes: int) -> str:
    """Return an expression for the index of the fixed-width time bucket that contains a timestamp."""
    return f"(({timestamp} - {_ORIGIN}) DIV INTERVAL '{minutes}' MINUTE)"


def time_bucket_start_expr(timestamp: str, minutes: int) -> str:
    return f"({_ORIGIN} + INTERVAL '{minutes}' MINUTE * {time_bucket_expr(timestamp, minutes)})"


def seconds_between(start: str, end: str) -> str:
    """Return an expression for the signed difference ``end - start`` in fractional seconds."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def date_tag_expr(date_expr: str) -> str:
    """Format a date as a ``yyyy_MM_dd`` tag name."""
    return f"replace(CAST({date_expr} AS STRING), '-', '_')"
