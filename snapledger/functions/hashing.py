"""Row hashes for fingerprints, sketches and salts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from snapledger.functions.sql import quoted

FINGERPRINT_EXPR = "lower(concat(lpad(hex(bit_xor(_high)), 16, '0'), lpad(hex(bit_xor(_low)), 16, '0')))"
"""XOR aggregate of :func:`row_hash128_exprs` over a set of rows. Pairs of identical rows cancel out."""


def row_hash(exprs: Iterable[str], seed: int = 0) -> str:
    """Return an expression for a 64-bit row hash.

    ``xxhash64`` skips nulls, so shifting a value into an adjacent null column would not change
    the hash. Including each column's null flag makes the hash sensitive to column position.
    """
    hash_args = "".join(f", {expr} IS NULL, {expr}" for expr in exprs)
    return f"xxhash64({seed}{hash_args})"


def row_hash128_exprs(columns: Sequence[str]) -> list[str]:
    """Return expressions for a 128-bit row hash, split into the columns ``_high`` and ``_low``."""
    exprs = [quoted(name) for name in columns]
    return [
        f"{row_hash(exprs, seed=1)} AS _high",
        f"{row_hash(reversed(exprs), seed=2)} AS _low",
    ]
