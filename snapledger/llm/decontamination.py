"""Detect and remove benchmark contamination in training documents using only Spark SQL functions.

The distinct benchmark n-gram hashes are broadcast, and each document's n-grams are probed against
them during the scan. Candidate matches are then verified by joining on the n-gram text, with
salting for skewed passages that appear in many documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from snapledger.functions.sql import array_literal, literal
from snapledger.functions.text import ascii_lower
from snapledger.llm import documents as docs
from snapledger.llm.staging import StagingArea, persist_table
from snapledger.operators.bloom import split_by_bloom_filter
from snapledger.operators.skew import join_skewed
from snapledger.sources.small import collect_metadata

WORD_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
"""All non-alphanumeric ASCII characters. Java's regex engine matches an explicit list twice as fast as ranges."""

MAX_BROADCAST_HASHES = 4_000_000

_WORDS_EXPR = f"regexp_extract_all({ascii_lower("coalesce(text, '')")}, {literal(f'[^{WORD_SEPARATORS}]+')}, 0) AS words"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Annotate each document with the words that match an n-gram of a benchmark item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An
    n-gram is ``window`` consecutive words of an item, or all words of a shorter item. Above
    ``max_broadcast`` n-grams, a fixed-size Bloom filter replaces the broadcast set, with the same result.

    Returns every row with ``n_words``, ``n_hit``, ``hit_spans`` (word ranges), ``item_ids``
    (sorted) and ``clean_text``, the text with matched words removed. These overwrite columns with
    the same names; all others pass through.

    Null and empty texts have no words in either input. Duplicate rows and rows with null or duplicate
    ids are each checked on their own text. Items with a null id still match but are not listed.
    """
    spans_df = _find_contaminated_spans(documents, benchmark, window, max_broadcast)
    empty_item_ids_expr = (
        f"CAST(array() AS ARRAY<{benchmark.schema['item_id'].dataType.simpleString()}>)"
    )
    return docs.unwrap_documents(
        docs.with_annotations(documents, spans_df),
        {
            "n_words": docs.word_count_expr("document.text", WORD_SEPARATORS),
            "n_hit": docs.span_word_count_expr("spans"),
            "hit_spans": f"coalesce(spans, {docs.EMPTY_SPANS_EXPR})",
            "item_ids": f"coalesce(item_ids, {empty_item_ids_expr})",
            "clean_text": docs.remove_spans("document.text", "spans", WORD_SEPARATORS),
        },
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the rows in which :func:`mark_contamination` finds no match, unchanged."""
    spans_df = _find_contaminated_spans(documents, benchmark, window, max_broadcast)
    return docs.unwrap_documents(
        docs.with_annotations(documents, spans_df).filter("spans IS NULL"), {}
    )


def _find_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int, max_broadcast: int
) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` for each ``row_key`` with at least one match."""
    if window < 1:
        raise ValueError("the window must be positive")
    with StagingArea(documents.sparkSession) as staging:
        benchmark_ngrams_df = staging.write(
            _extract_benchmark_ngrams(benchmark, window), "windows"
        )
        counts_by_length = dict(
            collect_metadata(
                benchmark_ngrams_df.groupBy("length").count(), "window lengths"
            )
        )
        doc_ngrams_df = _extract_document_ngrams(documents, sorted(counts_by_length))
        hashes_df = benchmark_ngrams_df.select("hash")
        if sum(counts_by_length.values()) <= max_broadcast:
            candidates_df = doc_ngrams_df.join(
                broadcast(hashes_df.distinct()), "hash", "left_semi"
            )
        else:
            candidates_df, _ = split_by_bloom_filter(doc_ngrams_df, hashes_df, ["hash"])
        phrases_df = candidates_df.selectExpr(
            "row_key",
            "start",
            "start + length AS end",
            "array_join(ngram, ' ') AS phrase",
        )
        matches_df = join_skewed(
            staging.write(phrases_df, "suspects"),
            benchmark_ngrams_df.select("phrase", "item_id"),
            ["phrase"],
        )
        return persist_table(
            docs.merge_spans(
                matches_df, "sort_array(collect_set(item_id)) AS item_ids"
            ),
            "contamination",
        )


def _extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items_df = benchmark.selectExpr("item_id", _WORDS_EXPR).selectExpr(
        "*", f"least(size(words), {window}) AS length"
    )
    ngrams_df = _explode_ngrams(items_df.filter("length > 0"))
    return ngrams_df.selectExpr(
        "item_id", "length", "hash", "array_join(ngram, ' ') AS phrase"
    ).distinct()


def _extract_document_ngrams(documents: DataFrame, lengths: list[int]) -> DataFrame:
    tokenized_df = documents.selectExpr(docs.ROW_KEY_EXPR, _WORDS_EXPR)
    with_lengths_df = tokenized_df.selectExpr(
        "*", f"explode({array_literal(lengths, 'INT')}) AS length"
    )
    return _explode_ngrams(with_lengths_df.filter("length <= size(words)"))


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``ngram`` of ``length`` words, with its ``start`` and ``hash``."""
    return (
        df.selectExpr("*", "explode(sequence(0, size(words) - length)) AS start")
        .selectExpr("* EXCEPT (words)", "slice(words, start + 1, length) AS ngram")
        .selectExpr("*", "xxhash64(ngram) AS hash")
    )
