"""Weak-supervision labelling functions for toxicity: lexicons, regexes, and lexicons learned from labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import exprs_to_columns
from snapledger.llm.arrays import mix64, offsets_to_parent_indices, segment_sum
from snapledger.llm.staging import StagingArea
from snapledger.llm.tasks import Columns, map_texts
from snapledger.llm.tokenizing import HashTable
from snapledger.llm.words import Words, is_alphanumeric, to_utf8_buffer, hash_windows

# Common abusive English terms by category. Other languages are covered by the learned lexicons.
LEXICONS = {
    "name_calling": "clown clowns coward creep cretin fool fools freak idiot idiots imbecile jerk loser losers "
    "moron morons".split(),
    "belittling": "brainless dumb idiotic ignorant incompetent pathetic stupid ugly useless worthless".split(),
    "dehumanising": "disgusting filth filthy garbage parasite parasites scum subhuman trash vermin vile".split(),
    "profanity": "asshole bastard bitch bullshit crap damn dickhead fuck fucker fucking shit shitty".split(),
}

# Regexes for abusive phrases and writing styles, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|dumb|worthless)",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\b(?:go|should|hope you) die\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    "disguised_abuse": r"(?i)\b(?:f\*+c?k|sh[*!1]t|b[*!1]tch|[1!]d[i1!][o0]t|id[1!][o0]t|stup[1!]d|m0r[o0]n)",
    "shouting": r"\b[A-Z]{3,}[ !]+[A-Z]{3,}[ !]+[A-Z]{3,}\b",
    "exclaiming": r"[!?]{3}",
}

_STEM_BYTES = (0, 4, 5, 6)
"""Prefix lengths in bytes for learned terms, used to cover inflections. 0 means the whole word."""
_MIN_TOXIC_TEXTS = 3
_MAX_COUNT_PER_TEXT = 4
_MIN_RATE_RATIO = 10
_MIN_LOG_LIKELIHOOD_RATIO = 11
_DENSITY_THRESHOLD = 0.01


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lower-cased runs of ASCII letters, digits and characters outside ASCII."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    return Words.of_runs(data, offsets, is_alphanumeric(data) | (data >= 0x80))


def _hash_stems(words: Words, stem_bytes: int) -> np.ndarray:
    if not stem_bytes:
        return words.hashes
    return replace(words, ends=np.minimum(words.ends, words.starts + stem_bytes)).hashes


@dataclass(frozen=True)
class Voters:
    """A set of labelling functions (voters): two per lexicon (term presence and density) and one per regex.

    ``tables`` holds one hash table per stem length, mapping each term to a bitmask of the lexicons containing it.
    """

    lexicons: tuple[str, ...]
    tables: dict[int, HashTable]
    patterns: dict[str, str]

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        learned_terms: Mapping[int, np.ndarray],
    ) -> Voters:
        """Build voters from lexicons, regexes, and the output of :func:`learn_terms`."""
        hashed_lexicons = {
            name: (0, split_lowercase_words(pa.array(words, pa.string())).hashes)
            for name, words in lexicons.items()
        }
        hashed_lexicons |= {
            f"learned_{stem_bytes or 'words'}": (stem_bytes, terms)
            for stem_bytes, terms in learned_terms.items()
        }
        if len(hashed_lexicons) > 31:
            raise ValueError("there is room for 31 lexicons, the learned ones included")
        masks: dict[int, dict[int, int]] = {}
        for bit, (stem_bytes, terms) in enumerate(hashed_lexicons.values()):
            for term in terms.tolist():
                term_masks = masks.setdefault(stem_bytes, {})
                term_masks[term] = term_masks.get(term, 0) | 1 << bit
        tables = {
            stem_bytes: HashTable(16 * len(term_masks))
            for stem_bytes, term_masks in masks.items()
        }
        for stem_bytes, term_masks in masks.items():
            tables[stem_bytes].put(
                np.array(list(term_masks), np.uint64),
                np.array(list(term_masks.values())),
            )
        return cls(("any_lexicon", *hashed_lexicons), tables, dict(patterns))

    @property
    def names(self) -> list[str]:
        return [
            f"{name}_{suffix}"
            for suffix in ("dense", "present")
            for name in self.lexicons
        ] + list(self.patterns)

    def vote(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a boolean text-by-voter matrix. The first voter, ``any_lexicon_dense``, is the best predictor."""
        masks = np.zeros(len(words), np.int32)
        for stem_bytes, table in self.tables.items():
            masks |= np.maximum(table.get(_hash_stems(words, stem_bytes)), 0)
        hit_indices = np.flatnonzero(masks)
        in_lexicon = [
            masks[hit_indices] > 0,
            *(masks[hit_indices] >> bit & 1 for bit in range(len(self.lexicons) - 1)),
        ]
        offsets = np.searchsorted(hit_indices, words.offsets)
        hit_counts = np.column_stack(
            [segment_sum(is_hit, offsets, np.int64) for is_hit in in_lexicon]
        )
        is_dense = (hit_counts >= 2) & (
            hit_counts >= _DENSITY_THRESHOLD * words.counts[:, None]
        )
        matches = (
            pc.match_substring_regex(texts.fill_null(""), pattern)
            for pattern in self.patterns.values()
        )
        return np.column_stack(
            [
                is_dense,
                hit_counts > 0,
                *(match.to_numpy(zero_copy_only=False) for match in matches),
            ]
        )


def learn_terms(labelled_df: DataFrame, max_terms: int) -> dict[int, np.ndarray]:
    """Return hashes of the terms far more frequent in toxic (``label`` 1) than clean (0) texts, by stem length.

    A term must appear in several toxic texts and pass a likelihood-ratio test. Exact duplicates and most
    near-duplicates are removed first; otherwise every word of a heavily duplicated text would pass.
    Only the top ``max_terms`` by log-likelihood ratio are kept.
    """
    with StagingArea(labelled_df.sparkSession) as staging:
        minhash_df = map_texts(
            labelled_df,
            _assign_minhash_families,
            "text STRING, label INT, family BIGINT, n_words BIGINT",
        )
        representative = expr("min(struct(text, label, n_words)) AS first")
        deduped_df = staging.write(
            minhash_df.groupBy("family").agg(representative).select("first.*"),
            "labelled",
        )
        word_counts = dict(deduped_df.groupBy("label").sum("n_words").collect())
        toxic_share = (word_counts.get(1, 0) + 1) / (sum(word_counts.values()) + 2)
        counts_df = map_texts(
            deduped_df,
            _count_terms,
            "stem INT, term BIGINT, texts BIGINT, toxic BIGINT, clean BIGINT",
        )
        llr_expr = f"""toxic * ln(toxic / (toxic + clean) / {toxic_share}D)
                       + clean * ln(greatest(clean, 1) / (toxic + clean) / {1 - toxic_share}D)"""
        top_terms = (
            counts_df.groupBy("stem", "term")
            .agg(
                *exprs_to_columns(
                    "sum(texts) AS texts", "sum(toxic) AS toxic", "sum(clean) AS clean"
                )
            )
            .filter(
                f"texts >= {_MIN_TOXIC_TEXTS} AND {llr_expr} >= {_MIN_LOG_LIKELIHOOD_RATIO}"
            )
            .filter(
                f"toxic / {toxic_share}D >= {_MIN_RATE_RATIO} * clean / {1 - toxic_share}D"
            )
            .orderBy(expr(llr_expr).desc(), "stem", "term")
            .limit(max_terms)
            .toArrow()
        )
    stem_lengths = top_terms["stem"].to_numpy()
    terms = top_terms["term"].to_numpy().view(np.uint64)
    return {stem_bytes: terms[stem_lengths == stem_bytes] for stem_bytes in _STEM_BYTES}


def _assign_minhash_families(rows: pa.RecordBatch) -> Columns:
    """Set each text's ``family`` to the MinHash of its five-word shingles, which near-duplicates usually share."""
    words = split_lowercase_words(rows["text"])
    minhashes = segment_sum(words.hashes, words.offsets)
    starts = words.window_starts(5)
    np.minimum.at(
        minhashes,
        offsets_to_parent_indices(words.offsets)[starts],
        hash_windows(words.hashes, 5)[starts],
    )
    return rows["text"], rows["label"], minhashes.view(np.int64), words.counts


def _count_terms(rows: pa.RecordBatch) -> Columns:
    """Count the toxic texts containing each term, and its toxic and clean occurrences (capped per text)."""
    words = split_lowercase_words(rows["text"])
    text_indices = offsets_to_parent_indices(words.offsets)
    labels = rows["label"].to_numpy()
    parts = []
    for stem_bytes in _STEM_BYTES:
        terms = _hash_stems(words, stem_bytes)
        _, first_indices, counts = np.unique(
            terms + mix64(text_indices.view(np.uint64)),
            return_index=True,
            return_counts=True,
        )
        unique_terms, inverse = np.unique(terms[first_indices], return_inverse=True)
        is_toxic = labels[text_indices[first_indices]]
        capped_counts = np.minimum(counts, _MAX_COUNT_PER_TEXT)
        bin_weights = is_toxic, capped_counts * is_toxic, capped_counts * (1 - is_toxic)
        sums = (
            np.bincount(inverse, weights).astype(np.int64) for weights in bin_weights
        )
        parts.append(
            (np.full(len(unique_terms), stem_bytes), unique_terms.view(np.int64), *sums)
        )
    return [np.concatenate(column) for column in zip(*parts)]
