"""Cross-document substring deduplication using prefix-partitioned suffix trees.

A corpus-wide suffix tree is too large for a single machine. Following Mansour et al., "ERA:
Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings" (2011), it is
partitioned by prefixes just long enough for each subtree to be built independently in memory.

The tree is sparse. Each word window is represented by its minimizer: the suffix starting in the
window whose prefix has the smallest hash. Identical windows select the same minimizer and land in
the same subtree. Adjacent windows usually share a suffix, which stores the words of all of them.
A duplicate is then an internal node whose depth, plus the length of the left context common to
its leaves, is at least the window length.

Text with a short period, such as one repeated phrase, produces the same suffix in every period.
Overlapping identical suffixes are therefore collapsed into one leaf, whose ``stretch`` is the
distance from the first to the last. They all have the same matches, so a duplicate span found in
the first is extended by ``stretch``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.llm import documents as docs
from snapledger.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    segment_sum,
)
from snapledger.llm.counting import CorpusCounts, map_with_counts
from snapledger.llm.staging import StagingArea, persist_table
from snapledger.llm.tasks import Columns, map_partitions, slice_batches
from snapledger.llm.words import Words, hash_windows
from snapledger.operators.skew import join_lookup

SEPARATORS = r"\x20\x09-\x0D"

_SUFFIX_FIELDS = (
    "prefix",
    "siblings",
    "start",
    "end",
    "lead",
    "stretch",
    "first_byte",
    "bytes",
)
_SUFFIXES = f"""row_key STRING, doc_id BIGINT, text BINARY,
                suffixes ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _SUFFIX_FIELDS)}>>"""
_REPEATS = "row_key STRING, start INT, end INT"


def deduplicate_substrings(
    documents: DataFrame, window: int = 50, max_subtree: int = 1024
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Windows
    are matched against the original input, so the first document containing a passage keeps all of
    its occurrences. ``max_subtree`` caps the suffixes per prefix; it bounds memory use and does not
    affect the result.

    Returns every row with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``repeats``, the maximal word spans removed. These overwrite existing columns of the same name;
    all other columns pass through.

    Null, empty and short texts are unchanged. Rows sharing an id are evaluated separately and are
    not deduplicated against each other. Rows with a null id are kept but excluded from matching.
    """
    if window < 1 or max_subtree < 1:
        raise ValueError("the window and the size of a subtree must be positive")
    passages = (
        docs.select_keyed_texts(documents)
        .filter("doc_id IS NOT NULL")
        .selectExpr("*", "0 AS start", "0 AS stretch")
    )
    with StagingArea(documents.sparkSession) as staging:
        duplicate_spans = reduce(
            DataFrame.union,
            _find_duplicate_spans(passages, window, max_subtree, staging),
        )
        merged_spans = persist_table(docs.merge_spans(duplicate_spans), "repeats")
    return docs.unwrap_documents(
        docs.with_annotations(documents, merged_spans),
        {
            "text": docs.remove_spans("document.text", "spans", SEPARATORS),
            "n_words": docs.word_count_expr("document.text", SEPARATORS),
            "n_removed": docs.span_word_count_expr("spans"),
            "repeats": f"coalesce(spans, {docs.EMPTY_SPANS_EXPR})",
        },
    )


def _find_duplicate_spans(
    passages: DataFrame, window: int, max_subtree: int, staging: StagingArea
) -> Iterator[DataFrame]:
    """Yield DataFrames of duplicate word spans, partitioning by progressively longer prefixes.

    In an oversized subtree, identical suffixes are first grouped into one leaf, and those outside
    the earliest document are marked as duplicates. The rest are repartitioned by a longer prefix.
    The final prefix is the full window, so a subtree that is still oversized holds only identical suffixes.
    """
    for length in sorted({max(window // 3, 1), max(2 * window // 3, 1), window}):
        suffixes = _find_shared_prefix_suffixes(passages, window, length, staging)
        subtrees = (
            suffixes.filter(f"siblings <= {max_subtree}")
            .repartition("prefix")
            .sortWithinPartitions("prefix")
        )
        yield staging.write(
            map_partitions(subtrees, partial(_search_subtrees, window), _REPEATS),
            "repeats",
        )

        # Texts that differ only in whitespace stay separate leaves until the final prefix groups them.
        leaf_expr = "prefix" if length == window else "unhex(md5(text))"
        oversized = suffixes.filter(f"siblings > {max_subtree}").selectExpr(
            "*", f"{leaf_expr} AS leaf"
        )
        if oversized.isEmpty():
            return
        leaves = staging.write(
            oversized.groupBy("leaf").agg(expr("min(doc_id) AS first_id")), "leaves"
        )
        joined = join_lookup(oversized, leaves, ["leaf"], "inner")
        yield joined.filter("doc_id > first_id").selectExpr(
            "row_key", "start", "end + stretch AS end"
        )
        passages = joined.filter("doc_id = first_id").select(
            "row_key", "doc_id", "text", "start", "stretch"
        )


class _Suffixes(NamedTuple):
    """Sampled suffixes, each with its prefix hash, first word index, word span covered by its windows, and stretch."""

    prefixes: np.ndarray
    heads: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stretches: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int, length: int) -> _Suffixes:
        prefixes = hash_windows(words.hashes, length)
        # Pack the position into the low bits so the sliding minimum breaks ties by leftmost prefix.
        minimizers = prefixes >> 32 << 32 | np.arange(len(prefixes), dtype=np.uint64)
        covered, num_candidates = 1, window - length + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        starts = words.window_starts(window)
        heads = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
        runs = run_offsets(heads)
        first, last = runs[:-1], runs[1:] - 1
        heads, starts, ends = heads[first], starts[first], starts[last] + window

        # A suffix is shorter than two windows, so combining a few prefix hashes covers all its words.
        content_hashes = (ends - starts).astype(np.uint64)
        for step in range(0, 2 * window - length, length):
            content_hashes = mix64(
                content_hashes ^ prefixes[np.minimum(starts + step, ends - length)]
            )
        indices, stretches = _collapse_periodic_suffixes(content_hashes, starts, window)
        return cls(
            prefixes[heads[indices]],
            heads[indices],
            starts[indices],
            ends[indices],
            stretches,
        )


def _collapse_periodic_suffixes(
    content_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the stretch of each run of identical suffixes less than a window apart.

    Suffixes from different texts are at least a window apart, so runs never cross text boundaries.
    """
    order = np.argsort(content_hashes, kind="stable")
    positions = starts[order]
    runs = run_offsets(
        content_hashes[order], np.cumsum(np.diff(positions, prepend=0) >= window)
    )
    first, last = runs[:-1], runs[1:] - 1
    text_order = np.argsort(order[first])
    return order[first][text_order], (positions[last] - positions[first])[text_order]


def _find_shared_prefix_suffixes(
    passages: DataFrame, window: int, length: int, staging: StagingArea
) -> DataFrame:
    """Return suffixes that share a ``length``-word prefix, with their text and prefix count (``siblings``).

    A suffix with a unique prefix is the only leaf in its subtree and cannot be part of a duplicate.
    """

    def hash_prefixes(texts: pa.Array) -> np.ndarray:
        return _Suffixes.of(Words.split(texts), window, length).prefixes

    # Minimizers over n hashes have an expected density of 2 / (n + 1).
    suffixes_per_word = 2 / (window - length + 2)
    with StagingArea(passages.sparkSession) as count_staging:
        list_shared_suffixes = partial(_list_suffixes, window, length)
        suffix_lists = map_with_counts(
            passages,
            [hash_prefixes],
            list_shared_suffixes,
            _SUFFIXES,
            count_staging,
            suffixes_per_word,
        )
        suffixes = suffix_lists.selectExpr(
            "row_key", "doc_id", "text", "inline(suffixes)"
        ).selectExpr(
            "row_key",
            "doc_id",
            "prefix",
            "siblings",
            *(
                f"CAST({name} AS INT) AS {name}"
                for name in ("start", "end", "lead", "stretch")
            ),
            "CAST(substring(text, first_byte + 1, bytes) AS STRING) AS text",
        )
        return staging.write(suffixes, "suffixes")


def _list_suffixes(
    window: int, length: int, passages: pa.RecordBatch, counts: CorpusCounts
) -> Columns:
    slice_results = (
        _locate_suffixes(window, length, batch) for batch in slice_batches([passages])
    )
    suffixes_per_passage, prefixes, *position_fields = map(
        np.concatenate, zip(*slice_results)
    )
    prefix_counts = counts.of(prefixes)
    fields = [
        field[prefix_counts > 1]
        for field in (prefixes.view(np.int64), prefix_counts, *position_fields)
    ]
    offsets = lengths_to_offsets(
        segment_sum(
            prefix_counts > 1, lengths_to_offsets(suffixes_per_passage), np.int64
        )
    )
    suffixes = to_list_array(
        pa.StructArray.from_arrays(fields, _SUFFIX_FIELDS), offsets
    )
    return passages["row_key"], passages["doc_id"], passages["text"], suffixes


def _locate_suffixes(
    window: int, length: int, passages: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the suffix count per passage, then each suffix's prefix hash, word positions and byte range."""
    words = Words.split(passages["text"])
    prefixes, heads, starts, ends, stretches = _Suffixes.of(words, window, length)
    offsets = np.searchsorted(heads, words.offsets)
    passage_indices = offsets_to_parent_indices(offsets)
    shift = (passages["start"].to_numpy() - words.offsets[:-1])[passage_indices]
    word_fields = (
        starts + shift,
        ends + shift,
        heads - starts,
        stretches + passages["stretch"].to_numpy()[passage_indices],
    )
    byte_fields = (
        words.starts[starts] - words.text_offsets[passage_indices],
        words.ends[ends - 1] - words.starts[starts],
    )
    return np.diff(offsets), prefixes, *word_fields, *byte_fields


def _search_subtrees(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Find duplicates in suffixes sorted by prefix, carrying each slice's last subtree over to the next."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches):
        suffixes = pa.concat_batches([*pending, batch])
        last_subtree_start = run_offsets(suffixes["prefix"].to_numpy())[-2]
        pending = [suffixes[last_subtree_start:]]
        if last_subtree_start:
            yield _find_subtree_duplicates(suffixes[:last_subtree_start], window)
    for suffixes in pending:
        yield _find_subtree_duplicates(suffixes, window)


class _CompactTrie:
    """A compact trie of word sequences, stored as sorted leaves and a longest common prefix (LCP) array.

    The leaves under an internal node of depth d form a contiguous run whose adjacent LCPs are at least d.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ):
        steps = np.arange(lengths.max() + 1)
        paths = symbols.take(starts[:, None] + direction * steps, mode="clip") * (
            steps < lengths[:, None]
        )
        self._leaves = np.argsort(
            paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel()
        )
        mismatches = np.diff(paths[self._leaves], axis=0) != 0
        mismatches[:, -1] = True
        self._parting_depths = np.append(0, mismatches.argmax(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return a node id per sequence, shared by exactly the sequences that match up to ``depth``."""
        node_ids = np.empty(len(self._leaves), np.int64)
        node_ids[self._leaves] = np.cumsum(self._parting_depths < depth)
        return node_ids


def _find_subtree_duplicates(suffixes: pa.RecordBatch, window: int) -> Columns:
    """Return the duplicate word span of each suffix with windows that also occur in an earlier document."""
    words = Words.split(suffixes["text"])
    doc_ids, leads, starts, stretches = (
        suffixes[name].to_numpy() for name in ("doc_id", "lead", "start", "stretch")
    )
    heads = words.offsets[:-1] + leads
    depths = words.counts - leads
    forward_trie = _CompactTrie(words.hashes, heads, depths, 1)
    backward_trie = _CompactTrie(words.hashes, heads - 1, leads, -1)

    min_lead = np.full(len(doc_ids), window)
    max_lead = np.full(len(doc_ids), -1)
    for lead in range(leads.max() + 1):
        candidates = np.flatnonzero((leads >= lead) & (depths >= window - lead))
        window_keys = forward_trie.nodes_at(window - lead) * (
            len(doc_ids) + 1
        ) + backward_trie.nodes_at(lead)
        unique_keys, group_ids = np.unique(window_keys[candidates], return_inverse=True)
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
        duplicates = candidates[doc_ids[candidates] > min_doc_ids[group_ids]]
        min_lead[duplicates], max_lead[duplicates] = (
            np.minimum(min_lead[duplicates], lead),
            lead,
        )

    # Every window of a suffix contains its first word, so their union is one contiguous span.
    matched = np.flatnonzero(max_lead >= 0)
    span_bounds = (
        starts + leads - max_lead,
        starts + leads - min_lead + window + stretches,
    )
    return suffixes["row_key"].take(matched), *(bound[matched] for bound in span_bounds)
