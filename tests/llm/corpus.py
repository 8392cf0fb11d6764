"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapledger.sources.small import create_local_df

Document = tuple[int | None, str | None]

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Twice the very same row of words"),
    (9005, "Twice the very same row of words"),
    (9005, "the same id with another text"),
    (None, "Twice the very same row of words"),
    (None, None),
    (-(2**63), "İ ΟΔΟΣ Straße no\u00a0break \U0001f600 \x00 e\u0301"),
    (2**63 - 1, f"{'x' * 70_000} {'x' * 70_000}y twice the very same row of words"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "document",
    "found",
    "spans",
    "start",
    "length",
    "count",
    "score",
    "rank",
    "key",
)


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that test for name collisions."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.selectExpr(
        "*",
        *(
            f"'own' AS {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def generate_overlapping_corpus(
    seed: int, num_docs: int, vocab_size: int, doc_length: int
) -> list[Document]:
    """Generate random documents plus duplicates, near-duplicates and splices of earlier ones, with unordered ids."""
    rng = random.Random(seed)

    def generate_words(num_words: int) -> list[str]:
        return [
            f"{rng.choice('wwwW')}{rng.randrange(vocab_size)}" for _ in range(num_words)
        ]

    texts = [generate_words(doc_length)]
    while len(texts) < num_docs:
        source = rng.choice(texts)
        split_index = rng.randint(0, len(source))
        edited = (
            source[:split_index]
            + generate_words(rng.randint(0, 2))
            + source[split_index + rng.randint(0, 2) :]
        )
        spliced = generate_words(doc_length // 3) + source[split_index:]
        texts.append(
            rng.choice(
                [
                    generate_words(rng.randint(1, doc_length)),
                    source,
                    edited,
                    edited,
                    edited,
                    spliced,
                ]
            )
        )
    doc_ids = rng.sample(range(2 * num_docs), num_docs)
    return [
        (doc_id, "".join(word + rng.choice("   \n\t") for word in words))
        for doc_id, words in zip(doc_ids, texts)
    ]
