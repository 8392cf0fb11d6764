"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and returns results for an entire input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.sql import literal
from snapledger.llm import substrings
from snapledger.llm.backoff import backoff_scores
from snapledger.llm.decontamination import mark_contamination
from snapledger.llm.jaccard import JaccardJoin
from snapledger.llm.language import LanguageBloomFilters
from snapledger.llm.neighbours import VectorIndex
from snapledger.llm.packing import chunk_documents, pack_chunks
from snapledger.llm.token_counts import count_tokens
from snapledger.llm.toxicity import ToxicityModel
from snapledger.llm.urls import ALLOW, BLOCK, classify_urls
from snapledger.sources.inputs import read_input
from snapledger.sources.small import create_local_df

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXIC_FROM = 0.3

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

_HELD_OUT = "(crc32(CAST(doc_id AS STRING)) % 4 <=> 2)"
"""Predicate selecting a deterministic 25% holdout set that is excluded from model training."""


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_input(spark, data_dir, "documents"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed position of each chunk, with its token ids replaced by a checksum."""
    chunks = chunk_documents(
        documents, PACKING_TOKENIZER, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model fitted on the training split."""
    documents = read_input(spark, data_dir, "documents")
    filters = LanguageBloomFilters.fit(documents.filter(f"NOT {_HELD_OUT}"))
    return filters.identify(documents).selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark text, with a count and digest of the matched items."""
    documents, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(documents, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model of the whole corpus."""
    return backoff_scores(read_input(spark, data_dir, "documents"), order=3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = substrings.deduplicate_substrings(
        read_input(spark, data_dir, "documents"), window=50
    )
    whitespace_pattern = literal(rf"[{substrings.SEPARATORS}]{{2,}}+|[\x09-\x0D]")
    digest_expr = f"sha2(trim(regexp_replace(coalesce(text, ''), {whitespace_pattern}, ' ')), 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_words", "n_removed", digest_expr)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the token limit."""
    return count_tokens(
        read_input(spark, data_dir, "documents"), COUNTING_TOKENIZER
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split's texts and labels."""
    documents, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = ToxicityModel.fit(
        documents.filter(f"NOT {_HELD_OUT}"), labels.filter(f"NOT {_HELD_OUT}")
    )
    return model.score(documents).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "toxicity AS score",
        f"IF(toxicity >= {TOXIC_FROM}D, 1, 0) AS predicted",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page and return the allow/block verdict and the matching rule."""
    rules = create_local_df(
        spark, URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    classified = classify_urls(
        read_input(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_input(spark, data_dir, "documents")
    )
