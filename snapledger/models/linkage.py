"""Record linkage: match a snapshot's deletes to its inserts of the same person under a new key.

Pairs are scored following Fellegi and Sunter, "A Theory for Record Linkage" (1969). No manual
labelling is needed: rows with the same key in consecutive snapshots are matches, and rows with
unrelated keys are non-matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from snapledger.functions.sql import (
    array_literal,
    count_true_expr,
    exprs_to_columns,
    quoted,
)
from snapledger.functions.text import folded
from snapledger.operators.series import SnapshotSeries, get_last_per_group
from snapledger.operators.skew import join_lookup
from snapledger.sources.small import collect_metadata
from snapledger.sources.workspace import Workspace

_MISSING, _DIFFERENT, _SIMILAR, _EQUAL = _LEVELS = range(4)
_MAX_EDIT_DISTANCE = 2
_MAX_DELETION_VARIANT_LENGTH = 48


def _agreement_level_expr(old: str, new: str, field: str) -> str:
    old_value = f"{old}.{quoted(field)}"
    new_value = f"{new}.{quoted(field)}"
    return f"""CASE WHEN {old_value} = {new_value} THEN {_EQUAL}
                    WHEN {old_value} IS NULL OR {new_value} IS NULL THEN {_MISSING}
                    WHEN levenshtein({folded(old_value)}, {folded(new_value)}, {_MAX_EDIT_DISTANCE}) >= 0
                        THEN {_SIMILAR}
                    ELSE {_DIFFERENT} END"""


def _comparison_vector_expr(old: str, new: str, fields: Sequence[str]) -> str:
    return f"array({', '.join(_agreement_level_expr(old, new, field) for field in fields)})"


def evidence(series: SnapshotSeries, fields: Sequence[str]) -> DataFrame:
    """Build the input for both training and matching in one pass over the snapshots.

    Each deleted or inserted row is returned as ``position``, ``number``, ``is_new`` and
    ``person``. Retained keys are aggregated to a count per agreement ``pattern``.
    """
    (key,) = series.layout.quoted_keys
    is_retained = "present AND before IS NOT NULL"
    record_struct = f"struct(position, {key} AS number, present AS is_new, coalesce(after, before) AS person)"
    return (
        series.narrowed(*fields)
        .steps("position > 0")
        .groupBy(
            expr(f"IF({is_retained}, NULL, {record_struct}) AS mover"),
            expr(
                f"IF({is_retained}, {_comparison_vector_expr('before', 'after', fields)}, NULL) AS pattern"
            ),
        )
        .count()
        .selectExpr("mover.*", "pattern", "count")
    )


def _select_linkage_records(evidence_df: DataFrame) -> DataFrame:
    return evidence_df.filter("number IS NOT NULL").selectExpr(
        "position", "number", "is_new", "person", "xxhash64(number) AS lot"
    )


@dataclass(frozen=True)
class LinkageModel:
    """Match weights: the log odds that each field and agreement level adds in favour of a match."""

    weights: dict[str, tuple[float, ...]]

    @classmethod
    def fit(
        cls, evidence_df: DataFrame, fields: Sequence[str], max_non_matches: int
    ) -> LinkageModel:
        """Fit weights by comparing the agreement patterns of retained keys in :func:`evidence` with non-matches.

        The number of non-matching pairs is quadratic, so at most ``max_non_matches`` are sampled per date.
        """
        matches_df = evidence_df.filter("pattern IS NOT NULL").selectExpr(
            "true AS same", "pattern", "count"
        )
        grouped_non_matches = _sample_non_matches(
            _select_linkage_records(evidence_df), max_non_matches
        ).groupBy(
            *exprs_to_columns(
                "false AS same",
                f"{_comparison_vector_expr('old', 'new', fields)} AS pattern",
            )
        )
        patterns_df = matches_df.unionByName(grouped_non_matches.count())

        level_counts: Counter = Counter()
        pair_counts: Counter = Counter()
        max_patterns = 2 * len(_LEVELS) ** len(fields)
        for is_match, pattern, count in collect_metadata(
            patterns_df, "agreement patterns", max_patterns
        ):
            pair_counts[is_match] += count
            level_counts.update(
                {
                    (is_match, field, level): count
                    for field, level in zip(fields, pattern)
                }
            )

        def estimate_prob(is_match: bool, field: str, level: int) -> float:
            return (level_counts[is_match, field, level] + 1) / (
                pair_counts[is_match] + len(_LEVELS)
            )

        return cls(
            {
                field: tuple(
                    log(estimate_prob(True, field, n) / estimate_prob(False, field, n))
                    for n in _LEVELS
                )
                for field in fields
            }
        )

    def log_odds(self, old: str, new: str) -> str:
        return " + ".join(
            f"{array_literal(weights, 'DOUBLE')}[{_agreement_level_expr(old, new, field)}]"
            for field, weights in self.weights.items()
        )


def _sample_non_matches(records_df: DataFrame, num_buckets: int) -> DataFrame:
    """Pair one deleted row with one inserted row per date and hash bucket.

    The pairing is pseudorandom but deterministic, and needs only one small aggregation.
    """
    return (
        records_df.groupBy(expr(f"pmod(lot, {num_buckets})"), "position")
        .agg(
            *exprs_to_columns(
                "min_by(person, lot) FILTER (WHERE NOT is_new) AS old",
                "max_by(person, lot) FILTER (WHERE is_new) AS new",
            )
        )
        .filter("old IS NOT NULL AND new IS NOT NULL")
    )


def _generate_candidate_pairs(
    records_df: DataFrame,
    fields: Sequence[str],
    min_equal_fields: int,
    workspace: Workspace,
) -> DataFrame:
    """Generate a linear number of (deleted, inserted) pairs that agree on at least ``min_equal_fields`` fields.

    Each such field combination is a blocking key. A block with at most two rows per side yields all its
    pairs. Larger blocks are split by typo-tolerant keys on each remaining field, and each row in a
    sub-block is paired with up to two from the other side. The skipped rows are no better matches.
    Blocks and rows are shuffled as hashes; values are joined back only for the resulting pairs.
    """

    def select_side(alias: str, condition: str) -> DataFrame:
        columns = (
            "position",
            f"lot AS {alias}_lot",
            f"struct(number, person) AS {alias}",
        )
        return records_df.filter(condition).selectExpr(*columns)

    members_df = _build_exact_blocks(records_df, fields, min_equal_fields)
    blocks_df = workspace.write(_summarise_blocks(members_df), "blocks")
    exact_pairs_df = blocks_df.selectExpr("*", "explode(olds) AS old_lot").selectExpr(
        "position", "old_lot", "explode(news) AS new_lot"
    )
    oversized_df = members_df.join(
        blocks_df.filter("is_crowded"), ["position", "block"], "left_semi"
    )
    fuzzy_members_df = workspace.write(
        _build_fuzzy_blocks(oversized_df, records_df, fields), "refined_blocks"
    )
    fuzzy_pairs_df = (
        join_lookup(
            fuzzy_members_df,
            _summarise_blocks(fuzzy_members_df),
            ["position", "block"],
            "inner",
        )
        .selectExpr("*", "explode(IF(is_new, olds, news)) AS other")
        .selectExpr(
            "position",
            "IF(is_new, other, lot) AS old_lot",
            "IF(is_new, lot, other) AS new_lot",
        )
    )
    return (
        exact_pairs_df.union(fuzzy_pairs_df)
        .distinct()
        .join(select_side("old", "NOT is_new"), ["position", "old_lot"])
        .join(select_side("new", "is_new"), ["position", "new_lot"])
    )


def _build_exact_blocks(
    records_df: DataFrame, fields: Sequence[str], min_equal_fields: int
) -> DataFrame:
    """Assign each row a ``block`` per combination of non-null fields, with the ``remaining`` field indices."""
    field_indices = range(len(fields))

    def block_expr(key_indices: Sequence[int]) -> str:
        remaining = array_literal(
            (n for n in field_indices if n not in key_indices), "INT"
        )
        return f"struct({' ^ '.join(f'hash_{n}' for n in key_indices)} AS block, {remaining} AS remaining)"

    values = (f"person.{quoted(field)}" for field in fields)
    hashes = (
        f"IF({value} IS NULL, NULL, xxhash64({n}, {value})) AS hash_{n}"
        for n, value in enumerate(values)
    )
    sizes = range(min_equal_fields, len(fields) + 1)
    blocks = ", ".join(
        block_expr(key_indices)
        for size in sizes
        for key_indices in combinations(field_indices, size)
    )
    return (
        records_df.selectExpr("*", *hashes)
        .selectExpr("*", f"inline(array({blocks}))")
        .filter("block IS NOT NULL")
    )


def _build_fuzzy_blocks(
    members_df: DataFrame, records_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Split blocks by fuzzy keys on each remaining field, so that values one typo apart share a key.

    The keys are the folded value's single-character deletions, or the prefix and suffix of a very long value.
    """
    values = ", ".join(folded(f"person.{quoted(field)}") for field in fields)
    affix_length = _MAX_DELETION_VARIANT_LENGTH // 2
    deletions = (
        "transform(sequence(1, length(value) + 1), at -> overlay(value, '', at, 1))"
    )
    keys = f"""array_union(IF(length(value) <= {_MAX_DELETION_VARIANT_LENGTH + 1}, {deletions}, array()),
                           IF(length(value) > {_MAX_DELETION_VARIANT_LENGTH},
                              array(left(value, {affix_length}), right(value, {affix_length})), array()))"""
    return (
        members_df.select("position", "lot", "block", "remaining")
        .join(records_df, ["position", "lot"])
        .selectExpr("*", "explode(remaining) AS field")
        .selectExpr("*", f"array({values})[field] AS value")
        .selectExpr("*", f"explode({keys}) AS key")
        .selectExpr("position", "lot", "is_new", "xxhash64(block, field, key) AS block")
    )


def _summarise_blocks(members_df: DataFrame) -> DataFrame:
    """Return up to two ``olds`` and two ``news`` per block with rows on both sides, flagging blocks with more."""

    def min_max_expr(condition: str) -> str:
        return f"array_distinct(array(min(IF({condition}, lot, NULL)), max(IF({condition}, lot, NULL))))"

    is_oversized = "greatest(count_if(is_new), count_if(NOT is_new)) > 2 AS is_crowded"
    return (
        members_df.groupBy("position", "block")
        .agg(
            *exprs_to_columns(
                f"{min_max_expr('NOT is_new')} AS olds",
                f"{min_max_expr('is_new')} AS news",
                is_oversized,
            )
        )
        .filter("olds[0] IS NOT NULL AND news[0] IS NOT NULL")
    )


def match_rekeyed_records(
    evidence_df: DataFrame,
    model: LinkageModel,
    workspace: Workspace,
    min_equal_fields: int = 3,
) -> DataFrame:
    """Return each deleted ``old_number`` in :func:`evidence` with its ``new_number`` and ``score``, or nulls.

    Each deleted row selects its best candidate, then each inserted row keeps the best of those pairs.
    The score's prior is the odds of picking the correct insert for that date at random. A pair that
    differs in at most one field always qualifies; others need a score of at least 0.5.
    """
    records_df = _select_linkage_records(evidence_df)
    fields = list(model.weights)
    equal_field_count = count_true_expr(
        f"old.person.{name} = new.person.{name}" for name in map(quoted, fields)
    )
    insert_counts_df = (
        records_df.filter("is_new")
        .groupBy("position")
        .agg(expr("count(*) AS arrivals"))
    )
    candidates_df = _generate_candidate_pairs(
        records_df, fields, min_equal_fields, workspace
    )
    # Safe to broadcast: there is one row per date, and SnapshotCalendar limits the number of dates.
    scored_df = candidates_df.join(broadcast(insert_counts_df), "position").selectExpr(
        "position",
        "old.number AS old_number",
        "new.number AS new_number",
        f"{equal_field_count} AS agreeing",
        f"1 / (1 + arrivals * exp(-({model.log_odds('old.person', 'new.person')}))) AS score",
    )
    best_df = get_last_per_group(
        scored_df, ["position", "old_number"], ["agreeing", "score", "new_number"]
    )
    eligible_df = best_df.filter(f"agreeing >= {len(fields) - 1} OR score >= 0.5")
    matched_df = get_last_per_group(
        eligible_df, ["position", "new_number"], ["agreeing", "score", "old_number"]
    )
    deleted_df = records_df.filter("NOT is_new").selectExpr(
        "position", "number AS old_number"
    )
    return deleted_df.join(
        matched_df.drop("agreeing"), ["position", "old_number"], "left"
    )
