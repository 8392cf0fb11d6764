"""Score documents with a stupid-backoff n-gram model built from the same corpus.

Based on Brants et al., "Large Language Models in Machine Translation" (2007): a word's score is
its relative frequency given the longest context it was seen with, multiplied by a constant penalty
for each context word dropped. This needs only raw counts, so there is no training step: one
hash-partitioned count table per n-gram length is joined to the documents' n-grams (see
``counting``), and the log scores are summed per document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapledger.llm.arrays import segment_sum
from snapledger.llm.counting import CorpusCounts, map_with_counts
from snapledger.llm.staging import StagingArea, persist_table
from snapledger.llm.tasks import Columns
from snapledger.llm.words import Words, hash_windows

_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_unseen BIGINT, n_backoffs BIGINT, log10_score DOUBLE"


def backoff_scores(
    documents: DataFrame, order: int = 3, penalty: float = 0.4
) -> DataFrame:
    """Score each document using corpus-wide counts of n-grams of up to ``order`` words.

    Words are split on ASCII whitespace, with A-Z lowercased. No word or n-gram is pruned. Counts
    exclude the occurrence being scored (leave-one-out); otherwise every n-gram would count as seen.
    A word that occurs nowhere else scores ``penalty`` divided by the corpus word count.

    Returns per row: ``doc_id``, ``n_words``, ``n_unseen`` (words that occur nowhere else),
    ``n_backoffs`` (penalties applied), ``log10_score`` (summed over words) and ``perplexity``, which
    is high for text unlike the rest of the corpus. Scores are not probabilities; compare them only
    within one run.

    Null or blank text has no words, a score of 0 and a null perplexity. Duplicate rows are each
    counted and scored, null ids pass through, and other columns are ignored.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError(
            "the order must be positive and the penalty above 0 and at most 1"
        )
    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    extractors = [partial(_extract_ngrams, length) for length in range(1, order + 1)]
    with StagingArea(documents.sparkSession) as staging:
        scores_df = map_with_counts(
            texts, extractors, partial(_score_batch, order, penalty), _SCHEMA, staging
        )
        perplexity_expr = "pow(10, try_divide(-log10_score, n_words)) AS perplexity"
        return persist_table(scores_df, "backoff_scores").selectExpr(
            "*", perplexity_expr
        )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts))


def _extract_ngrams(length: int, texts: pa.Array) -> np.ndarray:
    return _hash_ngrams(_split_words(texts), length)


def _hash_ngrams(words: Words, length: int) -> np.ndarray:
    """Hash all n-grams of ``length`` words. For unigrams, add one empty n-gram per word to count the corpus size."""
    if length == 1:
        return np.concatenate([words.hashes, np.zeros(len(words), np.uint64)])
    return hash_windows(words.hashes, length)[words.window_starts(length)]


def _score_batch(
    order: int, penalty: float, rows: pa.RecordBatch, counts: CorpusCounts
) -> Columns:
    """Score a batch from unigrams up, replacing each estimate when a higher-order n-gram was seen."""
    words = _split_words(rows["text"])
    ngram_counts, other_word_count = np.split(counts.of(_hash_ngrams(words, 1)) - 1, 2)
    is_unseen = ngram_counts == 0
    frequency = np.where(is_unseen, 1, ngram_counts) / (other_word_count + is_unseen)
    backoffs = is_unseen.astype(np.int64)
    for length in range(2, order + 1):
        last_word_indices = words.window_starts(length) + length - 1
        context_counts = ngram_counts
        ngram_counts = np.zeros_like(ngram_counts)
        ngram_counts[last_word_indices] = (
            counts.of(_hash_ngrams(words, length), length - 1) - 1
        )
        seen = np.flatnonzero(ngram_counts)
        frequency[seen] = ngram_counts[seen] / np.maximum(
            context_counts[seen - 1], ngram_counts[seen]
        )
        backoffs[last_word_indices] += 1
        backoffs[seen] = 0
    scores = np.log10(frequency) + backoffs * np.log10(penalty)
    totals = segment_sum(is_unseen, words.offsets, np.int64), segment_sum(
        backoffs, words.offsets
    )
    return rows["doc_id"], words.counts, *totals, segment_sum(scores, words.offsets)
