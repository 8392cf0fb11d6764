"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

``chunk_documents`` tokenizes and chunks, ``pack_chunks`` assigns each chunk a sequence and offset,
and ``assemble_sequences`` builds the training rows. A single plan covers the whole corpus, but it
is computed from the length histogram alone, and each chunk gets its position by joining to it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snapledger.llm import documents as docs
from snapledger.llm.arrays import lengths_to_offsets, concat_ranges
from snapledger.llm.packing_plan import Placement, plan_packing
from snapledger.llm.staging import persist_table
from snapledger.llm.tasks import Columns, map_texts
from snapledger.llm.tokenizing import TokenizerFile, get_worker_cache
from snapledger.operators.skew import get_shuffle_partitions
from snapledger.sources.small import collect_metadata, create_local_df

_LANES_PER_TASK = 8
_CHUNK_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def chunk_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset
    in the document), ``length`` and ``ids`` (little-endian uint32 token ids). Every chunk of a
    document is full except possibly the last. A null or empty text yields only ``end_id``. Duplicate
    rows and rows with a null ``doc_id`` each yield their own chunks. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_file = documents.sparkSession.sparkContext.broadcast(
        TokenizerFile.read(tokenizer)
    )
    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    return map_texts(
        texts, partial(_chunk_batch, tokenizer_file, end_id, capacity), _CHUNK_SCHEMA
    )


def _chunk_batch(
    file: Broadcast, end_id: int, capacity: int, rows: pa.RecordBatch
) -> Columns:
    token_ids, offsets = get_worker_cache(file).encode(rows["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(rows)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * capacity, capacity
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(chunk_lengths) * token_ids.itemsize),
        pa.py_buffer(token_ids),
    ]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(chunk_lengths), buffers)
    return (
        rows["doc_id"].take(doc_indices),
        chunk_indices,
        chunk_indices * capacity,
        chunk_lengths,
        chunks,
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 4096, groups: int = 256
) -> DataFrame:
    """Bin-pack rows by ``length`` into a near-minimal number of sequences, adding ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. ``groups`` is the number
    of sizes that long chunks are rounded up to during planning; more groups waste less space.

    Chunks of equal length, including duplicate rows, each get a distinct position. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all other columns are preserved.
    """
    spark = chunks.sparkSession
    columns = (
        "CAST(length AS BIGINT) AS length",
        "monotonically_increasing_id() AS serial",
        "struct(*) AS document",
    )
    staged_chunks = persist_table(chunks.selectExpr(*columns), "pieces")
    valid_length = expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(
        collect_metadata(
            staged_chunks.groupBy(valid_length).count(), "lengths", capacity + 1
        )
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Each placement exhausts a length or at least halves a run's free space, so the capacity bounds the plan size.
    plan_schema = ", ".join(f"{name} BIGINT" for name in Placement._fields)
    plan = create_local_df(
        spark, plan_packing(histogram, capacity, groups), plan_schema
    )
    assigned_chunks = (
        _rank_within_length(staged_chunks, histogram)
        .join(broadcast(plan), "length")
        .selectExpr("*", "rank - first_rank AS place")
        .filter("place >= 0 AND place < count")
    )
    return docs.unwrap_documents(
        assigned_chunks,
        {
            "sequence_id": "first_sequence + place DIV each",
            "offset": "offset + place % each * length",
        },
    )


def _rank_within_length(chunks: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0, salting frequent lengths into buckets (``lane``) to avoid skew.

    There is at most one bucket per length plus a few per task, so their offsets are safe to broadcast.
    """
    spark = chunks.sparkSession
    rows_per_bucket = (
        sum(histogram.values()) // (_LANES_PER_TASK * get_shuffle_partitions(spark)) + 1
    )
    bucket_counts = [
        (length, -(-count // rows_per_bucket)) for length, count in histogram.items()
    ]
    salted = chunks.join(
        broadcast(create_local_df(spark, bucket_counts, "length BIGINT, lanes BIGINT")),
        "length",
    )
    salted = salted.selectExpr(
        "* EXCEPT (lanes)", "pmod(xxhash64(serial), lanes) AS lane"
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS before"
    )
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .selectExpr("length", "lane", offset_expr)
    )
    return salted.join(broadcast(bucket_offsets), ["length", "lane"]).selectExpr(
        "length",
        "document",
        "before + row_number() OVER (PARTITION BY length, lane ORDER BY serial) - 1 AS rank",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
