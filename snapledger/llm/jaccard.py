"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple token orderings.

If two sets meet the similarity threshold, their prefixes must share a token under any global
token ordering. Following Rong et al., "Efficient and Scalable Processing of String Similarity
Join" (2013), prefixes are indexed under the rarest-first ordering. A candidate pair must also
share a prefix token under each additional ordering before the full sets are compared.

Identical sets are deduplicated before the join. A shingle unique to one document sorts first in every
ordering and cannot be in any intersection, so most documents are pruned map-side and never shuffled.
A large duplicate cluster is a hot key in every later join (on set, token or component), so each handles skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from snapledger.functions.sql import all_of, exprs_to_columns
from snapledger.llm import documents as docs
from snapledger.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sum,
)
from snapledger.llm.counting import CorpusCounts, map_with_counts
from snapledger.llm.staging import StagingArea, persist_table
from snapledger.llm.tasks import Columns, slice_texts
from snapledger.llm.words import Words, hash_windows
from snapledger.operators.graph import connected_components
from snapledger.operators.skew import join_lookup, join_skewed

_TILE_SIDE = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash.
    A text with fewer words yields a single shingle. A null or blank text has no shingles and never
    matches. ``orders`` is the number of token orderings; it affects performance but not results.

    Each row is matched on its own text, even when ids are duplicated. A row with a null id is linked
    as usual but never provides the component id. Only ``doc_id`` and ``text`` are used for matching.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and orders must be positive, and the threshold in (0, 1]"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        return self._grouped(documents).select("doc_id", "n_shingles", "component_id")

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id in each component, and deduplicate repeated rows."""
        key_counts = self._grouped(documents).groupBy("row_key", "is_first").count()
        duplicates = persist_table(
            key_counts.filter("count > 1 OR NOT is_first"), "copies"
        )
        deduped = docs.with_annotations(documents, duplicates).filter(
            "is_first IS NULL"
        )
        if not (repeated := duplicates.filter("is_first")).isEmpty():
            deduped = deduped.union(
                docs.with_annotations(documents, repeated)
                .filter("is_first")
                .dropDuplicates(["row_key"])
            )
        return docs.unwrap_documents(deduped, {})

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct shingle sets, and the document-to-set mapping.

        Links are (``set_id``, ``other_set_id``, ``similarity``) and the mapping is (``doc_id``, ``set_id``).
        A document with a null ``set_id`` has no links or duplicates. The number of links is quadratic
        in the size of a near-duplicate cluster; :meth:`components` avoids enumerating them all.
        """
        with StagingArea(documents.sparkSession) as staging:
            profiles, sets = self._distinct_sets(documents, staging)
            entries = self._index(sets, staging).selectExpr("*", "set_id AS component")
            links = self._verified(
                self._pairs_across_components(entries, staging), sets, staging
            )
            set_ids = sets.select("fingerprint", "set_id")
            members = join_lookup(
                profiles.select("doc_id", "fingerprint"), set_ids, ["fingerprint"]
            )
            return (
                persist_table(
                    links.toDF("set_id", "other_set_id", "similarity"), "links"
                ),
                persist_table(members.select("doc_id", "set_id"), "members"),
            )

    def _grouped(self, documents: DataFrame) -> DataFrame:
        with StagingArea(documents.sparkSession) as staging:
            profiles, sets = self._distinct_sets(documents, staging)
            representatives = _get_component_representatives(
                sets, self._roots(sets, staging), staging
            )
            rows = profiles.select("row_key", "doc_id", "size", "fingerprint")
            assignments = join_lookup(
                rows, representatives, ["fingerprint"]
            ).selectExpr(
                "row_key",
                "doc_id",
                "size AS n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(first.row_key = row_key, true) AS is_first",
            )
            return persist_table(assignments, "components")

    def _roots(self, sets: DataFrame, staging: StagingArea) -> DataFrame:
        """Compute the connected components of the sets, skipping pairs already known to be connected.

        The first pass compares each set with the centre set of each of its tokens, which connects
        a near-duplicate cluster in linear time. The second pass verifies all remaining candidates
        that span two components, so no link that affects connectivity is missed.
        """
        entries = self._index(sets, staging).filter("set_id <> centre.set_id")
        centre_candidates = entries.filter(
            self._reaches("least(rest, centre.rest)", "size + centre.size")
        )
        links = self._verified(
            centre_candidates.select("set_id", "centre.set_id"), sets, staging
        )
        roots = connected_components(links, staging)
        remaining_pairs = self._pairs_across_components(
            _with_component(entries, roots), staging
        )
        cross_links = staging.write(
            self._verified(remaining_pairs, sets, staging).select("node", "other"),
            "bridges",
        )
        return (
            roots
            if cross_links.isEmpty()
            else connected_components(cross_links.union(roots), staging)
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _reaches(self, overlap: str, total_size: str) -> str:
        """Build an exact integer SQL predicate for whether two sets with this overlap meet the threshold."""
        numerator, denominator = self._ratio
        return (
            f"{overlap} * {numerator + denominator}L >= ({total_size}) * {numerator}L"
        )

    def _distinct_sets(
        self, documents: DataFrame, staging: StagingArea
    ) -> tuple[DataFrame, DataFrame]:
        """Return per-row shingle profiles and the distinct sets that may have a duplicate or a link."""
        array_columns = ["shared", *(f"prefix_{order}" for order in range(self.orders))]
        schema = "row_key STRING, doc_id BIGINT, fingerprint BINARY, size BIGINT, n_shared BIGINT, "
        schema += ", ".join(f"{name} ARRAY<BIGINT>" for name in array_columns)
        with StagingArea(documents.sparkSession) as count_staging:
            extractors = [lambda texts: self._shingles(texts)[0]]
            profiled = map_with_counts(
                docs.select_keyed_texts(documents),
                extractors,
                self._profile,
                schema,
                count_staging,
            )
            profiles = staging.write(profiled, "profiles")
        representative_agg = (
            "min(struct(doc_id IS NULL AS nameless, doc_id, row_key)) AS first"
        )
        set_aggs = (
            f"first({name}) AS {name}" for name in ("size", "n_shared", *array_columns)
        )
        sets = (
            profiles.filter("n_shared > 0")
            .groupBy("fingerprint")
            .agg(*exprs_to_columns(representative_agg, *set_aggs))
        )
        return profiles, staging.write(
            sets.selectExpr("monotonically_increasing_id() AS set_id", "*"), "sets"
        )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
        words = Words.split(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than the window still yields a single shingle.
        padded_offsets = lengths_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = hash_windows(padded, self.shingle_words)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles, offsets_to_parent_indices(offsets))
        return shingles[distinct_mask], segment_sum(distinct_mask, offsets, np.int64)

    def _profile(self, rows: pa.RecordBatch, counts: CorpusCounts) -> Columns:
        """Compute each set's shared shingles and prefixes. Both are empty if no prefix shingle is shared."""
        chunks = (
            self._shingles(rows["text"][text_slice])
            for text_slice in slice_texts(rows["text"])
        )
        shingles, sizes = map(np.concatenate, zip(*chunks))
        offsets = lengths_to_offsets(sizes)
        frequencies = counts.of(shingles)
        fingerprints = np.column_stack(
            [segment_sum(mix64(shingles, seed), offsets) for seed in (0, 1)]
        )
        numerator, denominator = self._ratio
        min_overlaps = np.maximum(-(-sizes * numerator // denominator), 1)
        n_shared = segment_sum(frequencies > 1, offsets, np.int64)
        prefix_sizes = np.maximum(n_shared - min_overlaps + 1, 0)
        n_shared[prefix_sizes == 0] = 0

        shared_mask = (frequencies > 1) & np.repeat(n_shared > 0, sizes)
        shared = shingles[shared_mask]
        shared_offsets = lengths_to_offsets(n_shared)
        list_arrays = [to_list_array(shared.view(np.int64), shared_offsets)]
        for order in range(self.orders):
            sort_keys = mix64(shared, order) if order else frequencies[shared_mask]
            sorted_shingles = np.empty_like(shared)
            for start, end in pairwise(np.unique(shared_offsets).tolist()):
                sorted_shingles[start:end] = shared[start:end][
                    np.argsort(sort_keys[start:end], kind="stable")
                ]
            prefixes = sorted_shingles[concat_ranges(shared_offsets[:-1], prefix_sizes)]
            list_arrays.append(
                to_list_array(prefixes.view(np.int64), lengths_to_offsets(prefix_sizes))
            )
        return (
            rows["row_key"],
            rows["doc_id"],
            [row.tobytes() for row in fingerprints],
            sizes,
            n_shared,
            *list_arrays,
        )

    def _index(self, sets: DataFrame, staging: StagingArea) -> DataFrame:
        """Build an inverted index from each shared rarest-first prefix ``token`` to its sets and their ``centre``.

        ``rest`` is the number of shingles in a set from that token onward. It is an upper bound on the
        overlap of any pair for which this is the first common token, and every matching pair has one.
        """
        postings = sets.selectExpr(
            "set_id", "size", "n_shared", "posexplode(prefix_0) AS (i, token)"
        ).selectExpr("token", "set_id", "size", "n_shared - i AS rest")
        centre_agg = "min(struct(size - rest AS rarer, set_id, size, rest)) AS centre"
        token_stats = postings.groupBy("token").agg(
            *exprs_to_columns(centre_agg, "min(size) AS least_size", "count(*) AS sets")
        )
        entries = join_lookup(
            postings,
            staging.write(token_stats.filter("sets > 1"), "tokens"),
            ["token"],
            "inner",
        )
        candidate_entries = entries.filter(self._reaches("rest", "size + least_size"))
        return staging.write(candidate_entries.drop("least_size", "sets"), "entries")

    def _pairs_across_components(
        self, entries: DataFrame, staging: StagingArea
    ) -> DataFrame:
        """Generate candidate pairs of sets that share a token but have a different ``component``.

        The largest component for each token appears on only one side of the join. Both sides are
        partitioned into tiles to bound the number of pairs a task compares per token.
        """
        entries = staging.write(
            entries.select("token", "set_id", "size", "rest", "component"), "placed"
        )
        multi_component_tokens = (
            entries.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                *exprs_to_columns(
                    "max_by(component, count) AS main",
                    "sum(count) AS sets",
                    "max(count) AS in_main",
                )
            )
            .filter("sets > in_main")
        )
        postings = join_lookup(
            entries, staging.write(multi_component_tokens, "mixed"), ["token"], "inner"
        )
        tile_counts = {
            "row": f"ceil((sets - in_main) / {_TILE_SIDE})",
            "column": f"ceil(sets / {_TILE_SIDE})",
        }

        def assign_tiles(
            rows: DataFrame, alias: str, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            return rows.selectExpr(
                "token",
                f"pmod(xxhash64(set_id), {tile_counts[hashed_axis]}) AS tile_{hashed_axis}",
                f"explode(sequence(0L, {tile_counts[replicated_axis]} - 1)) AS tile_{replicated_axis}",
                f"struct(set_id, size, rest, component, component = main AS in_main) AS {alias}",
            )

        return (
            assign_tiles(postings.filter("component <> main"), "a", "row", "column")
            .join(
                assign_tiles(postings, "b", "column", "row"),
                ["token", "tile_row", "tile_column"],
            )
            .filter("b.in_main OR a.component < b.component")
            .filter(self._reaches("least(a.rest, b.rest)", "a.size + b.size"))
            .select("a.set_id", "b.set_id")
        )

    def _verified(
        self, candidates: DataFrame, sets: DataFrame, staging: StagingArea
    ) -> DataFrame:
        """Deduplicate and verify candidate set id pairs, returning links (``node``, ``other``, ``similarity``)."""
        ordered = candidates.toDF("a", "b").selectExpr(
            "least(a, b) AS node", "greatest(a, b) AS other"
        )
        pairs = staging.write(ordered.distinct(), "pairs")
        prefix_columns = [f"prefix_{order}" for order in range(1, self.orders)]
        prefix_filter = all_of(
            f"arrays_overlap(a.{prefix}, b.{prefix})" for prefix in prefix_columns
        )
        filtered = (
            _join_pair_columns(pairs, sets, ["size", *prefix_columns])
            .filter(prefix_filter)
            .select("node", "other")
        )
        return (
            _join_pair_columns(
                staging.write(filtered, "candidates"), sets, ["size", "shared"]
            )
            .selectExpr(
                "*",
                "size(array_intersect(a.shared, b.shared)) AS overlap",
                "a.size + b.size AS sizes",
            )
            .filter(self._reaches("overlap", "sizes"))
            .selectExpr("node", "other", "overlap / (sizes - overlap) AS similarity")
        )


def _join_pair_columns(
    pairs: DataFrame, sets: DataFrame, columns: list[str]
) -> DataFrame:
    """Attach ``columns`` from both sets of each pair as the structs ``a`` and ``b``.

    Both joins can be skewed: a cluster's centre is paired with every member and may be on either side.
    """
    set_structs = sets.select("set_id", struct(*columns))
    pairs_with_a = join_skewed(pairs, set_structs.toDF("node", "a"), ["node"])
    return join_skewed(
        pairs_with_a, set_structs.toDF("other", "b"), ["other"], probed=pairs
    )


def _get_component_representatives(
    sets: DataFrame, roots: DataFrame, staging: StagingArea
) -> DataFrame:
    """Map each set's ``fingerprint`` to the representative row (``first``) of its component."""
    assignments = staging.write(
        _with_component(sets.select("set_id", "fingerprint", "first"), roots), "placed"
    )
    representatives = staging.write(
        assignments.groupBy("component").agg(expr("min(first) AS first")), "firsts"
    )
    labels = join_lookup(
        assignments.select("fingerprint", "component"),
        representatives,
        ["component"],
        "inner",
    )
    return staging.write(labels.drop("component"), "labels")


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("set_id", "root"), "set_id", "left")
    return joined.selectExpr("* EXCEPT (root)", "coalesce(root, set_id) AS component")
