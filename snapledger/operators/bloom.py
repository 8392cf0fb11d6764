"""Bloom filter that separates possibly changed rows from unaffected rows without shuffling either."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snapledger.functions.sql import quoted_column_list
from snapledger.operators.skew import estimate_size_bytes, will_broadcast

FILTER_WORDS = 2**21
"""Maximum number of 64-bit words to broadcast. With 16 million keys, the false positive rate is about 3%."""

_BITS_PER_KEY = 4
_MIN_SIZE_RATIO = 4
_MAX_CHANGE_BYTES = 8 * 2**30
"""Larger change sets would saturate the filter, letting nearly every row pass."""


def should_use_bloom_filter(df: DataFrame, changes_df: DataFrame) -> bool:
    """Return whether a second scan of ``df`` is likely to cost less than the shuffle it avoids."""
    size_limit = min(estimate_size_bytes(df) // _MIN_SIZE_RATIO, _MAX_CHANGE_BYTES)
    return not will_broadcast(df) and estimate_size_bytes(changes_df) <= size_limit


def split_by_bloom_filter(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``changes_df`` and rows whose key definitely is not.

    Uses a blocked Bloom filter: each key sets a few bits in one word, and only non-zero words are
    stored. The filter has at most ``FILTER_WORDS`` rows regardless of the key count. Null is
    treated like any other key, and the key types must match on both sides.
    """
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright(_hash, {32 + 6 * n}) & 63 AS INT))"
        for n in range(_BITS_PER_KEY)
    )

    def with_bloom_bits(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.selectExpr(
            "*", f"xxhash64({quoted_column_list(keys)}) AS _hash"
        )
        return hashed_df.selectExpr(
            "* EXCEPT (_hash)",
            f"_hash & {FILTER_WORDS - 1} AS _word",
            f"{bitmask} AS _bits",
        )

    filter_df = (
        with_bloom_bits(changes_df).groupBy("_word").agg(expr("bit_or(_bits) AS _set"))
    )
    might_contain = expr("_word = _filter_word AND _set & _bits = _bits")
    candidates_df, unaffected_df = (
        with_bloom_bits(df)
        .join(broadcast(filter_df.toDF("_filter_word", "_set")), might_contain, how)
        .drop("_word", "_bits")
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unaffected_df
