"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. All filters share the same size and hash
functions and are stored side by side, one bit per language in each cell. A single lookup therefore
returns a bitmask of all languages that contain an n-gram. A text is assigned the language that
matches the most of its n-grams, after correcting for that filter's false positive rate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from snapledger.llm import documents as docs
from snapledger.llm.arrays import lengths_to_offsets, run_offsets, segment_sum
from snapledger.llm.staging import StagingArea
from snapledger.llm.tasks import Columns, map_partitions, slice_texts, apply_text_udf
from snapledger.sources.small import collect_metadata, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_LENGTHS = (2, 3, 4)
_BITS_PER_NGRAM = 16
_HELD_NGRAMS = 2**20
_BORROWED_RATIO = 8
"""An n-gram is excluded from a language as borrowed if another uses it at least this many times as often."""
# Odd 32-bit multipliers: one to combine the characters of an n-gram, and one per Bloom filter hash function.
_CHAIN = np.uint32(0x9E3779B1)
_PROBES = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_BLANK = ord(" ")


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Fitted Bloom filters. Bit ``l % 8`` of row ``l // 8`` of ``cells`` belongs to language ``l``."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, min_share: float = 1e-5) -> LanguageBloomFilters:
        """Fit the filters on the full ``text`` of all rows with a non-null ``lang``, including duplicates.

        Each language keeps the n-grams with a relative frequency of at least ``min_share``, so at
        most ``1 / min_share`` per language are collected, regardless of corpus size. Rows with no
        language or no letters are ignored. Raises ``ValueError`` if ``MAX_LANGUAGES`` is exceeded.
        """
        spark = documents.sparkSession
        labelled = documents.filter("lang IS NOT NULL").selectExpr(
            "lang", "make_valid_utf8(text) AS text"
        )
        partial_counts = map_partitions(
            labelled, _count_ngrams, "lang STRING, ngram INT, count BIGINT"
        )
        with StagingArea(spark) as staging:
            counts = staging.write(
                partial_counts.groupBy("lang", "ngram").agg(expr("sum(count) AS count"))
            )
            totals = collect_metadata(
                counts.groupBy("lang").sum("count"), "languages", MAX_LANGUAGES
            )
            totals.sort(key=lambda row: (-row[1], row[0]))
            indexed_totals = [(*row, index) for index, row in enumerate(totals)]
            frequent_ngrams = (
                counts.join(
                    broadcast(
                        create_local_df(
                            spark,
                            indexed_totals,
                            "lang STRING, total BIGINT, bit SHORT",
                        )
                    ),
                    "lang",
                )
                .selectExpr("bit", "ngram", "count / total AS share")
                .filter(col("share") >= min_share)
                .selectExpr("*", "max(share) OVER (PARTITION BY ngram) AS top_share")
                .filter(f"share * {_BORROWED_RATIO} > top_share")
                .select("bit", "ngram")
                .toArrow()
            )
        bits = frequent_ngrams["bit"].to_numpy()
        ngrams = frequent_ngrams["ngram"].to_numpy().view(np.uint32)
        return cls.of(
            {language: ngrams[bits == bit] for language, _, bit in indexed_totals}
        )

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray]) -> LanguageBloomFilters:
        """Build filters from each language's hashed n-grams. Ties resolve to the earlier language."""
        size = (
            2 ** (_BITS_PER_NGRAM * max([1, *map(len, profiles.values())])).bit_length()
        )
        cells = np.zeros((-(-len(profiles) // 8), size), np.uint8)
        rates = []
        for index, ngrams in enumerate(profiles.values()):
            row, bit = cells[index // 8], 1 << index % 8
            for cell_indices in _get_bloom_indices(ngrams, size):
                row[cell_indices] |= bit
            rates.append((np.count_nonzero(row & bit) / size) ** len(_PROBES))
        return cls(tuple(profiles), cells, np.array(rates))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams that match that language.

        Each row is classified independently, using only its full ``text``. A text that is null or
        has no letters gets ``und`` with a score of 0, as does every text if no language was fitted.
        Ties resolve to the language with more training text. Existing ``lang_pred`` and ``score``
        columns are replaced, and all other columns are preserved.
        """
        return docs.with_struct_fields(documents, self._prediction(documents))

    def drop_unidentified(
        self, documents: DataFrame, min_score: float = 0.25
    ) -> DataFrame:
        """Return, unchanged, the rows that :meth:`identify` assigns a language scoring at least ``min_score``."""
        prediction = self._prediction(documents)
        return documents.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def _prediction(self, documents: DataFrame) -> Column:
        spark = documents.sparkSession
        filters = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark,
            lambda texts: filters.value.predict(texts),
            "lang_pred STRING, score DOUBLE",
        )

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each text in a batch."""
        code_points, offsets = _normalize_texts(texts)
        hits = np.zeros((len(self.languages), len(texts)))
        totals = np.zeros(len(texts))
        for ngrams, within_text in _hash_ngrams(code_points, offsets):
            totals += segment_sum(within_text, offsets, np.int32)
            probes = list(_get_bloom_indices(ngrams, self.cells.shape[1]))
            for start, row in zip(range(0, len(self.languages), 8), self.cells):
                masks = (
                    np.bitwise_and.reduce(
                        [row.take(cell_indices) for cell_indices in probes]
                    )
                    * within_text
                )
                for bit, language_hits in enumerate(hits[start : start + 8]):
                    language_hits += segment_sum(masks >> bit & 1, offsets, np.int32)
        rates = self.false_positive_rates[:, None]
        scores = ((hits / np.maximum(totals, 1) - rates) / (1 - rates)).clip(0, 1)
        undetermined_scores = np.where(totals == 0, np.inf, -np.inf)
        best_indices = np.vstack([scores, undetermined_scores]).argmax(axis=0)
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), scores.max(
            axis=0, initial=0
        )


def _get_bloom_indices(ngrams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for multiplier in _PROBES:
        yield ngrams * multiplier >> 33 - size.bit_length()


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    letters = np.flatnonzero(np.strings.isalpha(code_points.view("<U1")))
    table = np.full(len(code_points), _BLANK, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and surround words with single spaces. Return the code points and text offsets."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = _build_lowercase_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    keep_mask = code_points != _BLANK
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], lengths_to_offsets(
        segment_sum(keep_mask, offsets, np.int32)
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash at every position and a mask of n-grams that end within their text."""
    hashes = code_points
    within_text = np.ones(len(code_points), bool)
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        hashes = hashes * _CHAIN
        hashes ^= hashes >> 15
        hashes[: 1 - length] += code_points[length - 1 :]
        within_text[np.maximum(offsets[1:] - length + 1, offsets[:-1])] = False
        if length in _NGRAM_LENGTHS:
            yield hashes, within_text.copy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate a partition's counts by language and n-gram, flushing whenever the buffer exceeds its limit."""
    buffer: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush_buffer() -> Iterator[Columns]:
        while buffer:
            language, (ngrams, counts) = buffer.popitem()
            yield pa.repeat(language, len(ngrams)), ngrams.view(np.int32), counts

    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = [
                np.unique(ngrams[within_text], return_counts=True)
                for text_slice in slice_texts(texts)
                for ngrams, within_text in _hash_ngrams(
                    *_normalize_texts(texts[text_slice])
                )
            ]
            buffer[language] = _merge_counts(
                [*partial_counts, buffer[language]]
                if language in buffer
                else partial_counts
            )
        if sum(len(ngrams) for ngrams, _ in buffer.values()) > _HELD_NGRAMS:
            yield from flush_buffer()
    yield from flush_buffer()


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams)
    offsets = run_offsets(ngrams[order])
    return ngrams[order[offsets[:-1]]], segment_sum(counts[order], offsets)
