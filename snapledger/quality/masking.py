"""Deterministic keyed masking of confidential values.

Equal inputs produce equal outputs and distinct inputs distinct outputs, preserving key uniqueness
and change detection. This is pseudonymisation: anyone with the secret can test candidate values.

The secret never leaves this process, but each field's derived keys appear as literals in the query
plan. Anyone who can read plans, in an event log or the Spark UI, can reverse integer masking and run
dictionary attacks on masked text. Protect access to plans as you would the unmasked data.
"""

from __future__ import annotations

import hmac
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import quoted

_FEISTEL_PASSES = 8


def _derive_key(secret: str, purpose: str) -> bytes:
    return hmac.digest(secret.encode(), purpose.encode(), "sha256")


def mask_text(rows: DataFrame, column: str, secret: str, field: str) -> DataFrame:
    """Replace each value with a keyed SHA-256 hex digest truncated to 128 bits, preserving nulls."""
    key = _derive_key(secret, f"text/{field}")[:16]
    binary_expr = f"CAST(CAST({quoted(column)} AS STRING) AS BINARY)"
    return rows.withColumn(
        column, F.expr(f"left(sha2(concat(X'{key.hex()}', {binary_expr}), 256), 32)")
    )


def mask_integer(
    rows: DataFrame, column: str, low: int, high: int, secret: str, field: str
) -> DataFrame:
    """Apply a keyed permutation of ``[low, high]`` to a column. Out-of-range values become null.

    Uses a Feistel network over a two-digit mixed-radix representation, so it needs neither a
    lookup table nor a shuffle. The few values outside the ``height * width`` domain skip that
    round's mixing, and the rotation at the end of each round moves them back into the domain.
    """
    x = quoted(column)
    range_size = high - low + 1
    height = isqrt(range_size)
    width = range_size // height

    def build_round_expr(round_index: int) -> str:
        key = f"{int.from_bytes(_derive_key(secret, f'integer/{field}/{round_index}')[:7])}L"
        digit = f"({x} DIV {width} + shiftrightunsigned(xxhash64({key}, {x} % {width}), 2)) % {height}"
        return f"(IF({x} < {height * width}, {digit} + {x} % {width} * {height}, {x}) + {key}) % {range_size}"

    zero_based_expr = (
        f"IF({x} BETWEEN {low} AND {high}, CAST({x} AS BIGINT) - ({low}), NULL)"
    )
    for expr in (
        zero_based_expr,
        *map(build_round_expr, range(_FEISTEL_PASSES)),
        f"{x} + ({low})",
    ):
        rows = rows.withColumn(column, F.expr(expr))
    return rows
