"""Map-side token counting per document using a two-tier lookup.

Token counts for the most frequent pre-tokens are broadcast in a hash table small enough to fit in
the CPU cache. The rest are encoded through a per-worker cache. No shuffle is required.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from snapledger.llm import documents as docs
from snapledger.llm.arrays import segment_sum
from snapledger.llm.tasks import Columns, map_partitions, slice_texts, apply_text_udf
from snapledger.llm.tokenizing import HashTable, TokenizerFile, get_worker_cache

_SAMPLING_TASKS = 64
_SAMPLED_BYTES_PER_TASK = 2**20


def count_tokens(
    documents: DataFrame, tokenizer: str, table_size: int = 2**16
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids the tokenizer library produces for the full ``text``.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file or a SentencePiece ``.model``. No BOS
    or EOS tokens are added. ``table_size`` caps the entries in the broadcast table, at 24 bytes each.
    The table's contents affect only performance.

    Null and empty texts have zero tokens, and invalid UTF-8 is counted as replacement characters. Rows
    are counted independently. An existing ``n_tokens`` column is overwritten; all others pass through.
    """
    spark = documents.sparkSession
    file = spark.sparkContext.broadcast(TokenizerFile.read(tokenizer))
    frequent = spark.sparkContext.broadcast(
        _build_token_count_table(documents, file, table_size)
    )
    return docs.with_struct_fields(
        documents,
        apply_text_udf(spark, partial(_count, file, frequent), "n_tokens BIGINT"),
    )


def _count(file: Broadcast, frequent: Broadcast, texts: pa.Array) -> Columns:
    cache = get_worker_cache(file)
    pretokens = cache.vocabulary.pretokens(texts)
    lengths = frequent.value.get(pretokens.hashes)
    misses = np.flatnonzero(lengths < 0)
    lengths[misses] = cache.lengths(pretokens, misses)
    return [segment_sum(lengths, pretokens.offsets, np.int64)]


def _build_token_count_table(
    documents: DataFrame, file: Broadcast, size: int
) -> HashTable:
    """Build the first-tier table from the most frequent pre-tokens sampled by a bounded number of tasks."""
    texts = documents.select("text").coalesce(_SAMPLING_TASKS)
    candidates = map_partitions(
        texts,
        partial(_sample_frequent_pretokens, file, size),
        "hash BIGINT, length INT, count INT",
    )
    totals = (
        candidates.toArrow().group_by(["hash", "length"]).aggregate([("count", "sum")])
    )
    top_pretokens = totals.sort_by([("count_sum", "descending")])[:size]
    table = HashTable(size)
    table.put(
        top_pretokens["hash"].to_numpy().view(np.uint64),
        top_pretokens["length"].to_numpy(),
    )
    return table


def _sample_frequent_pretokens(
    file: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    cache = get_worker_cache(file)
    counts = Counter()
    sampled_bytes = 0
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    ):
        pretokens = cache.vocabulary.pretokens(texts)
        hashes, first_indices, frequencies = np.unique(
            pretokens.hashes.view(np.int64), return_index=True, return_counts=True
        )
        is_repeated = frequencies > 1
        entries = zip(
            hashes[is_repeated].tolist(),
            cache.lengths(pretokens, first_indices[is_repeated]).tolist(),
        )
        counts.update(dict(zip(entries, frequencies[is_repeated].tolist())))
        sampled_bytes += len(pretokens.data)
        if sampled_bytes >= _SAMPLED_BYTES_PER_TASK:
            break
    if top_pretokens := counts.most_common(size):
        yield [
            list(column)
            for column in zip(*((*entry, count) for entry, count in top_pretokens))
        ]
