"""Strict string parsing. Malformed input becomes null and never fails the job."""

from __future__ import annotations

import re
from collections.abc import Sequence

from snapledger.functions.sql import literal

ISO_DATE = "yyyy-MM-dd"
MAX_DIGITS = 18

_DATE_PARTS = ("yyyy", "MM", "dd")


def full_match_expr(text: str, pattern: str) -> str:
    """Return a predicate that is true if the regex matches the entire string, including any trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def parse_number(text: str, decimal_places: int = 0, separator: str = ".") -> str:
    """Parse an optional sign and up to 18 ASCII digits as BIGINT, or as DECIMAL if ``decimal_places`` is set."""
    integer_regex = f"[+-]?[0-9]{{1,{MAX_DIGITS}}}"
    if not decimal_places:
        return f"IF({full_match_expr(text, integer_regex)}, try_cast({text} AS BIGINT), NULL)"
    decimal_regex = (
        f"{integer_regex}(?:{re.escape(separator)}[0-9]{{1,{decimal_places}}})?"
    )
    decimal_type = f"DECIMAL({MAX_DIGITS + decimal_places}, {decimal_places})"
    cast_expr = (
        f"try_cast(replace({text}, {literal(separator)}, '.') AS {decimal_type})"
    )
    return f"IF({full_match_expr(text, decimal_regex)}, {cast_expr}, NULL)"


def parse_date(text: str, formats: Sequence[str] = (ISO_DATE,)) -> str:
    """Parse a valid date in the years 0001 to 9999 that exactly matches one of the formats."""
    return f"coalesce({', '.join(_parse_date_with_format(text, pattern) for pattern in formats)})"


def _parse_date_with_format(text: str, pattern: str) -> str:
    tokens = re.split("(y+|M+|d+|[A-Za-z']+)", pattern)
    if sorted(tokens[1::2]) != sorted(_DATE_PARTS):
        day = f"try_to_date({text}, {literal(pattern)})"
        matches_format = f"date_format({day}, {literal(pattern)}) = {text}"
        return f"IF({matches_format} AND year({day}) BETWEEN 1 AND 9999, {day}, NULL)"
    # Numeric formats have fixed offsets, and extracting substrings is far cheaper than a date formatter.
    date_regex = "".join(
        f"[0-9]{{{len(p)}}}" if p in _DATE_PARTS else re.escape(p) for p in tokens
    )
    year, month, day = (
        f"substr({text}, {pattern.index(p) + 1}, {len(p)})" for p in _DATE_PARTS
    )
    cast_expr = f"try_cast(concat({year}, '-', {month}, '-', {day}) AS DATE)"
    return f"IF({full_match_expr(text, date_regex)} AND {year} <> '0000', {cast_expr}, NULL)"
