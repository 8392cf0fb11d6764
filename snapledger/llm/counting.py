"""Compute exact corpus-wide counts of hashed n-grams and join them back to their source texts.

A corpus has hundreds of times more n-grams than documents, so the usual explode, count and join
is restructured to shuffle about nine bytes per n-gram:

1. The texts are staged in batches of a few megabytes.
2. Each batch pre-aggregates its n-gram counts and emits one row of arrays per hash partition.
   Even a hot n-gram that makes up a third of the corpus is therefore shuffled once per batch.
3. Each partition aggregates those arrays into its part of the count table and joins the totals
   back to them. One sort serves both steps. One row per n-gram would cost several times the CPU,
   since most are distinct and each would pass through two hash aggregates and a hash join.
4. Only totals for n-grams found in multiple batches are returned, keyed by position in the batch's
   n-gram list and again as one row per batch and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapledger.llm.arrays import to_list_array, concat_ranges, run_offsets
from snapledger.llm.staging import StagingArea
from snapledger.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    map_texts,
    slice_batches,
)
from snapledger.operators.skew import estimate_size_bytes, get_shuffle_partitions

NgramExtractor = Callable[[pa.Array], np.ndarray]
"""Maps texts to the unsigned 64-bit hashes of the n-grams to count, one per occurrence."""

BATCH_BYTES = 4 * 2**20

_CODEC = "zstd"
_ANSWERS = "batch BIGINT, bytes INT, content BINARY"
_STORED_BYTES_PER_PARTITION = 2**20
"""Compressed size of about half a million words, whose n-grams and counts take roughly 5 MB."""
_PARTITIONS_PER_TASK = 4
"""Starting a Python task costs more than counting one hash partition, so each task processes several."""
_MAX_PARTITIONS = 2**15
"""Task limit, unless the session has more shuffle partitions. Beyond it, each task processes more
hash partitions of the same size."""


class CorpusCounts:
    """Lookup of corpus-wide counts for the n-grams in one batch."""

    def __init__(self, encoded_totals: pa.Table):
        self._answers = encoded_totals.select(
            ["extractor", "bytes", "content"]
        ).to_pylist()

    def of(self, ngrams: np.ndarray, extractor: int = 0) -> np.ndarray:
        """Return each n-gram's count. ``ngrams`` must be the given extractor's output for this batch."""
        sort_indices = np.argsort(ngrams)
        local_counts = np.diff(run_offsets(ngrams[sort_indices]))
        totals = local_counts.copy()
        for row in self._answers:
            if row["extractor"] == extractor:
                content = pa.decompress(row["content"], row["bytes"], _CODEC)
                deltas, shared_totals = np.frombuffer(content, "<i8").reshape(2, -1)
                totals[np.cumsum(deltas)] = shared_totals
        counts = np.empty(len(ngrams), np.int64)
        counts[sort_indices] = np.repeat(totals, local_counts)
        return counts


def map_with_counts(
    rows: DataFrame,
    extractors: Sequence[NgramExtractor],
    func: Callable[[pa.RecordBatch, CorpusCounts], Columns],
    schema: str,
    staging: StagingArea,
    per_word: float = 1.0,
) -> DataFrame:
    """Count the n-grams in the ``text`` column, then apply ``func`` to each batch of rows and its counts.

    Each extractor gets its own count table, built sequentially to limit disk usage. The result
    reads from ``staging`` and must be written before that context exits. ``per_word`` is the
    estimated number of n-grams an extractor emits per word; it is only used to size partitions.
    """
    stored = map_texts(rows, _compress, "content BINARY", BATCH_BYTES)
    batches = staging.write(
        stored.selectExpr("monotonically_increasing_id() AS batch", "content"),
        "batches",
    )
    totals_dfs = [
        staging.write(_shared_totals(batches, extractor, per_word)).selectExpr(
            "*", f"{index} AS extractor"
        )
        for index, extractor in enumerate(extractors)
    ]

    def process_batch(batch: pa.Table, encoded_totals: pa.Table) -> Columns:
        return func(_decompress(batch["content"][0]), CorpusCounts(encoded_totals))

    return map_cogroups(
        batches, reduce(DataFrame.union, totals_dfs), ["batch"], process_batch, schema
    )


def _shared_totals(
    batches: DataFrame, extractor: NgramExtractor, per_word: float
) -> DataFrame:
    """Return totals for n-grams in multiple batches, as one :func:`_answers` row per batch and hash partition."""
    spark = batches.sparkSession
    target_partitions = int(
        estimate_size_bytes(batches) * per_word / _STORED_BYTES_PER_PARTITION
    )
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(target_partitions / _PARTITIONS_PER_TASK),
    )
    num_tasks = min(target_tasks, max(_MAX_PARTITIONS, get_shuffle_partitions(spark)))
    partial_counts_df = map_partitions(
        batches,
        partial(_partition_ngram_counts, extractor, max(num_tasks, target_partitions)),
        "part INT, batch BIGINT, first INT, ngrams ARRAY<BIGINT>, counts ARRAY<INT>",
    ).repartitionById(num_tasks, "part")
    return map_groups(partial_counts_df, ["part"], _count_and_join, _ANSWERS)


def _partition_ngram_counts(
    extractor: NgramExtractor, partitions: int, stored: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows in stored:
        for batch_id, content in zip(rows["batch"].to_pylist(), rows["content"]):
            hashes = np.concatenate(
                [
                    extractor(chunk["text"])
                    for chunk in slice_batches([_decompress(content)])
                ]
            )
            ngrams, counts = np.unique(hashes, return_counts=True)
            partition_ids = (ngrams >> 32) * partitions >> 32
            offsets = run_offsets(partition_ids)
            starts = offsets[:-1]
            list_arrays = to_list_array(ngrams.view(np.int64), offsets), to_list_array(
                counts.astype(np.int32), offsets
            )
            yield partition_ids[starts], np.full(
                len(starts), batch_id
            ), starts, *list_arrays


def _count_and_join(shares: pa.Table) -> Columns:
    """Sum one hash partition's partial counts and return each batch's totals for n-grams in multiple batches."""
    lengths = pc.list_value_length(shares["ngrams"]).to_numpy()
    counts = pc.list_flatten(shares["counts"]).to_numpy().astype(np.int64)
    unique_ngrams, inverse_indices = np.unique(
        pc.list_flatten(shares["ngrams"]).to_numpy(), return_inverse=True
    )
    count_table = np.zeros(len(unique_ngrams), np.int64)
    np.add.at(count_table, inverse_indices, counts)
    totals = count_table[inverse_indices]
    shared = np.flatnonzero(totals > counts)
    batches = np.repeat(shares["batch"].to_numpy(), lengths)[shared]
    return _answers(
        batches,
        concat_ranges(shares["first"].to_numpy(), lengths)[shared],
        totals[shared],
    )


def _answers(batches: np.ndarray, positions: np.ndarray, totals: np.ndarray) -> Columns:
    """Encode each run of equal batch ids as one compressed row: delta-encoded positions, then totals."""
    offsets = run_offsets(batches)
    starts = offsets[:-1]
    deltas = np.diff(positions, prepend=0)
    deltas[starts] = positions[starts]
    payloads = [
        np.array([deltas[a:b], totals[a:b]], "<i8") for a, b in pairwise(offsets)
    ]
    compressed = [
        pa.compress(payload.tobytes(), _CODEC, asbytes=True) for payload in payloads
    ]
    return batches[starts], [payload.nbytes for payload in payloads], compressed


def _compress(rows: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=_CODEC, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return [[sink.getvalue().to_pybytes()]]


def _decompress(content: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_buffer(), options=options).read_next_batch()
