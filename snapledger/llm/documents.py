"""Adding findings to documents, whatever other columns they have and whether or not ids are unique."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import exprs_to_columns, literal, quoted
from snapledger.operators.bloom import FILTER_WORDS, split_by_bloom_filter
from snapledger.operators.skew import HotKeys, get_shuffle_partitions

ROW_KEY_EXPR = "concat_ws(':', hex(xxhash64(text)), doc_id) AS row_key"
"""Non-null join key, shared only by rows with the same id and text. Such rows get the same annotations."""

EMPTY_SPANS_EXPR = "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>)"

_KEYS_PER_BLOOM_WORD = 24


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        ROW_KEY_EXPR, "CAST(doc_id AS BIGINT) AS doc_id", "text"
    )


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a ``document`` struct to avoid name collisions."""
    return documents.selectExpr(ROW_KEY_EXPR, "struct(*) AS document")


def with_annotations(documents: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left join the output of :func:`wrap_documents` to a materialized table with one row per ``row_key``.

    Annotations grow with the corpus, so they are never broadcast. A fixed-size Bloom filter lets
    unannotated documents skip the shuffle, unless there are enough annotations to saturate it.
    """
    wrapped_df = wrap_documents(documents)
    # A row key is at most as frequent as its doc_id, so only scan the texts for skew if some id is hot.
    hot_ids = HotKeys.find(documents.select("doc_id"), ["doc_id"])
    hot_keys = (
        HotKeys.find(wrapped_df, ["row_key"]) if hot_ids else HotKeys(("row_key",))
    )
    if annotations_df.count() > _KEYS_PER_BLOOM_WORD * FILTER_WORDS:
        return _join_annotations(wrapped_df, annotations_df, hot_keys)
    candidates, unmatched = split_by_bloom_filter(
        wrapped_df, annotations_df, ["row_key"]
    )
    return _join_annotations(candidates, annotations_df, hot_keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def _join_annotations(
    df: DataFrame, annotations_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join on ``row_key``, salting hot keys by partition id since duplicate rows have the same content."""
    if not hot_keys:
        return df.join(annotations_df.hint("merge"), "row_key", "left")
    num_salts_expr = (
        f"IF({hot_keys.condition}, {get_shuffle_partitions(df.sparkSession)}, 1)"
    )
    salted = df.selectExpr("*", f"spark_partition_id() % {num_salts_expr} AS salt")
    replicated = annotations_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS salt"
    )
    return salted.join(replicated.hint("merge"), ["row_key", "salt"], "left").drop(
        "salt"
    )


def unwrap_documents(df: DataFrame, new_columns: Mapping[str, str]) -> DataFrame:
    """Flatten the ``document`` struct and add the ``new_columns`` expressions, replacing same-named columns."""
    doc_columns = {
        name.lower(): f"document.{quoted(name)}"
        for name in df.schema["document"].dataType.names
    }
    return df.selectExpr(
        *(
            doc_columns
            | {name: f"{expr} AS {name}" for name, expr in new_columns.items()}
        ).values()
    )


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    wrapped_df = documents.select(
        F.expr("struct(*) AS document"), struct_col.alias("found")
    )
    return unwrap_documents(
        wrapped_df,
        {name: f"found.{name}" for name in wrapped_df.schema["found"].dataType.names},
    )


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample about ``size`` rows, or all rows if there are fewer. Deterministic across task retries."""
    return df.filter(f"pmod(xxhash64({key}), {max(df.count(), 1)}) < {size}")


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return at most ``size`` rows, downsampling with :func:`sample_by_hash` before the single-task limit."""
    return sample_by_hash(df, key, 2 * size).orderBy(F.hash(key), key).limit(size)


def merge_spans(matches: DataFrame, *extra_aggs: str) -> DataFrame:
    """Merge the word ranges [``start``, ``end``) of each ``row_key`` into sorted, disjoint ``spans``.

    Starts and ends are sorted independently; there is a gap wherever a start is greater than
    the previous end. ``extra_aggs`` are additional aggregate expressions over the same matches.
    """
    return (
        matches.groupBy("row_key")
        .agg(
            *exprs_to_columns("collect_set(struct(start, end)) AS ranges", *extra_aggs)
        )
        .selectExpr(
            "* EXCEPT (ranges)",
            "sort_array(ranges.start) AS starts",
            "sort_array(ranges.end) AS ends",
        )
        .selectExpr(
            "* EXCEPT (starts, ends)",
            """zip_with(filter(starts, (start, i) -> i = 0 OR start > ends[i - 1]),
                        filter(ends, (end, i) -> i = size(ends) - 1 OR starts[i + 1] > end),
                        (start, end) -> named_struct('start', start, 'end', end)) AS spans""",
        )
    )


def span_word_count_expr(spans: str) -> str:
    """Return a SQL expression counting the words covered by disjoint ``spans``, or 0 if ``spans`` is null."""
    return f"coalesce(aggregate({spans}, 0L, (total, span) -> total + span.end - span.start), 0L)"


def word_count_expr(text: str, separators: str) -> str:
    """Return a SQL expression counting words. ``separators`` is the body of a regex character class."""
    return f"CAST(coalesce(regexp_count({text}, {literal(f'[^{separators}]+')}), 0) AS BIGINT)"


def remove_spans(text: str, spans: str, separators: str) -> str:
    """Return a SQL expression that removes the words in ``spans``, along with their leading separators."""
    token_pattern = literal(f"[{separators}]*+[^{separators}]++|[{separators}]++")
    removal_mask = f"""flatten(transform({spans}, (span, i) -> concat(
        array_repeat(false, span.start - coalesce(get({spans}, i - 1).end, 0)),
        array_repeat(true, span.end - span.start))))"""
    masked_tokens = f"zip_with(regexp_extract_all({text}, {token_pattern}, 0), {removal_mask}, (piece, cut) -> IF(cut, '', piece))"
    return f"IF({spans} IS NULL, {text}, array_join({masked_tokens}, ''))"
