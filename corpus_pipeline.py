"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is written as Parquet to shared storage and read back by the next. All but the last
preserve their input columns, and every stage returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from snapledger.llm.decontamination import drop_contaminated
from snapledger.llm.documents import unwrap_documents
from snapledger.llm.jaccard import JaccardJoin
from snapledger.llm.jobs import packing_manifest
from snapledger.llm.language import LanguageBloomFilters
from snapledger.llm.staging import persist_table
from snapledger.llm.substrings import deduplicate_substrings
from snapledger.settings import build_session
from snapledger.sources.inputs import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the ``lang`` column.

    Rows with a null ``lang`` are classified like any other, and duplicate rows get the same result.
    """
    return LanguageBloomFilters.fit(docs).drop_unidentified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Duplicate rows are reduced to one. Null ids sort last in a cluster. Texts without words are not clustered.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a lower ``doc_id``, and update ``n_chars``.

    Documents with all their words removed are dropped. Those with none removed are unchanged,
    including null and empty texts, rows with a null id, and rows duplicated only under the same id.
    """
    deduped_df = deduplicate_substrings(
        docs.selectExpr("doc_id", "text", "struct(*) AS document"), window=50
    )
    column_updates = {"text": "text"}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = "IF(n_removed > 0, length(text), document.n_chars)"
    return unwrap_documents(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), column_updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new Parquet folder for the places of all pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
