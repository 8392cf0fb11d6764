"""Approximate nearest neighbour search by inner product, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf.
Exact search on a sample of the queries determines how many leaves a query has to visit. Each
query then traverses the tree and is routed only to the shards that store the leaves it visited.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from snapledger.llm import documents as docs
from snapledger.llm.arrays import (
    to_list_array,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from snapledger.llm.kmeans_tree import KMeansTree
from snapledger.llm.staging import persist_table
from snapledger.llm.tasks import Columns, map_cogroups, map_partitions
from snapledger.sources.small import collect_metadata, create_local_df

_PROBE_SCHEMA = "vec_id BIGINT, vector ARRAY<DOUBLE>, shard BIGINT, leaves ARRAY<INT>"
_CANDIDATE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, leaf INT"
_QUERY_BATCH_SIZE = 256
_EXPANSION_FACTOR = 1.1
_ROUNDING_TOLERANCE = 1e-12

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """An index holding every valid vector with its ``leaf``, the broadcast tree, and per-node row counts.

    A vector is invalid if it is null or zero, contains a null or non-finite value, has no
    ``vec_id``, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Columns other than ``vec_id`` and ``embedding`` are ignored.
    """

    rows: DataFrame
    tree: Broadcast
    leaf_rows: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_size: int = 32_768,
        branching: int = 8,
        leaf_size: int = 32,
    ) -> VectorIndex:
        """Index all rows using a tree fitted on at most ``sample_size`` of them.

        A leaf holds up to ``leaf_size`` sampled vectors. Its total row count scales with the ratio
        of table size to sample size.
        """
        spark = embeddings.sparkSession
        dimension_counts = (
            _filter_valid_vectors(embeddings)
            .groupBy(expr("size(vector) AS length"))
            .count()
        )
        most_common = dimension_counts.orderBy(desc("count"), "length").first()
        dimension = most_common["length"] if most_common else 1
        vectors = _deduplicate_vectors(embeddings, dimension)
        sample = np.unique(
            _to_matrix(_sample_vectors(vectors, sample_size), dimension), axis=0
        )
        fitted_tree = KMeansTree.fit(
            sample if len(sample) else np.zeros((1, dimension)), branching, leaf_size
        )
        tree = spark.sparkContext.broadcast(fitted_tree)

        def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield *batch.columns, tree.value.leaves_of(_to_matrix(batch, dimension))

        rows = persist_table(
            map_partitions(
                vectors, assign_leaves, "vec_id BIGINT, vector ARRAY<DOUBLE>, leaf INT"
            ),
            "vector_index",
        )
        leaf_rows = np.zeros(len(fitted_tree.centres), np.int64)
        for leaf, count in collect_metadata(
            rows.groupBy("leaf").count(), "leaves", len(leaf_rows)
        ):
            leaf_rows[leaf] = count
        return cls(rows, tree, leaf_rows)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        calibration_size: int = 256,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Find each valid query's approximate top ``k`` neighbours by inner product, excluding its own id.

        Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``,
        which is exact in double precision. A query gets fewer than ``k`` rows only if the index has
        no more candidates.

        The number of leaves to visit is calibrated to reach the target ``recall`` on a sample of
        ``calibration_size`` queries. Each task holds at most about ``block_rows`` vectors and queries.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive and the recall in (0, 1]")
        spark = queries.sparkSession
        valid_queries = persist_table(
            _deduplicate_vectors(queries, self._dimension), "queries"
        )
        visits = self._calibrated_visits(
            _sample_vectors(valid_queries, calibration_size), k, recall
        )
        shard_layout = _ShardLayout.of(self.leaf_rows, block_rows)
        route_queries = partial(
            _generate_probes,
            self.tree,
            spark.sparkContext.broadcast(shard_layout),
            visits,
            k,
        )
        probes = persist_table(
            map_partitions(valid_queries, route_queries, _PROBE_SCHEMA), "probes"
        )

        # Replicate each shard once per block of queries routed to it. Shards with no queries are dropped.
        block_counts = persist_table(
            probes.groupBy("shard").agg(
                expr(f"ceil(count(*) / {block_rows}) AS blocks")
            ),
            "blocks",
        )
        sharded_rows = shard_layout.assign(self.rows).join(block_counts, "shard")
        candidates = map_cogroups(
            probes.join(block_counts, "shard").selectExpr(
                "*", "pmod(xxhash64(vec_id), blocks) AS block"
            ),
            sharded_rows.selectExpr("*", "explode(sequence(0L, blocks - 1)) AS block"),
            ["shard", "block"],
            partial(_search_shard, k, self._dimension),
            _CANDIDATE_SCHEMA,
        )
        return _top(candidates, k).select("query_id", "rank", "vec_id", "score")

    @property
    def _dimension(self) -> int:
        return self.tree.value.centres.shape[1]

    def _calibrated_visits(self, queries: pa.Table, k: int, recall: float) -> int:
        """Increase the number of leaves to visit until the sampled queries reach the target recall."""
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries, self._dimension)

        def search_brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                local_index = _InMemoryIndex.of(batch, vectors.shape[1])
                yield local_index.best(
                    query_ids, vectors, vectors @ local_index.vectors.T, k
                )

        ground_truth = _top(
            map_partitions(self.rows, search_brute_force, _CANDIDATE_SCHEMA), k
        ).toArrow()
        truth_query_ids = ground_truth["query_id"].to_numpy()
        truth_leaves = ground_truth["leaf"].to_numpy()
        required_visits = np.zeros(len(ground_truth))
        leaf_ranks = np.zeros(len(self.leaf_rows))
        for query_id, vector in zip(query_ids, vectors):
            leaves = list(self.tree.value.best_leaves(vector))
            leaf_ranks[leaves] = np.arange(1, len(leaves) + 1)
            required_visits[truth_query_ids == query_id] = leaf_ranks[
                truth_leaves[truth_query_ids == query_id]
            ]
        visits = 1
        while np.count_nonzero(required_visits <= visits) < recall * len(
            required_visits
        ):
            visits = int(visits * _EXPANSION_FACTOR) + 1
        log.info(
            "queries visit %d of %d leaves for a recall of %s",
            visits,
            np.count_nonzero(leaf_ranks),
            recall,
        )
        return visits


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        embeddings.selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id",
            "CAST(embedding AS ARRAY<DOUBLE>) AS vector",
        )
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x <> 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
    )


def _deduplicate_vectors(embeddings: DataFrame, dimension: int) -> DataFrame:
    vectors = _filter_valid_vectors(embeddings).filter(f"size(vector) = {dimension}")
    return vectors.groupBy("vec_id").agg(expr("min(vector) AS vector"))


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    return docs.bounded_sample(vectors, "vec_id", size).toArrow()


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), dimension)


def _top(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("*", rank_expr).filter(f"rank <= {k}")


@dataclass(frozen=True)
class _ShardLayout:
    """Maps leaves to shards. Small adjacent leaves share a shard, and an oversized leaf is split across several."""

    leaf_rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, leaf_rows: np.ndarray, shard_rows: int) -> _ShardLayout:
        shard_counts = -(-leaf_rows // shard_rows)
        first_shards = np.zeros_like(leaf_rows)
        next_shard = 0
        for leaf_slice in slice_by_size(leaf_rows, shard_rows):
            first_shards[leaf_slice] = next_shard
            next_shard += shard_counts[leaf_slice].max()
        return cls(leaf_rows, first_shards, shard_counts)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``shard`` column. The broadcast layout has one row per node, bounded by the tree's sample size."""
        nodes = list(
            zip(range(len(self.firsts)), self.firsts.tolist(), self.counts.tolist())
        )
        layout = create_local_df(
            rows.sparkSession, nodes, "leaf INT, first INT, count INT"
        )
        shard_expr = "first + pmod(xxhash64(vec_id), count) AS shard"
        return rows.join(broadcast(layout), "leaf").selectExpr(
            *rows.columns, shard_expr
        )


def _generate_probes(
    tree: Broadcast,
    layout: Broadcast,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Emit one row per (query, shard) pair, listing the leaves to search in that shard."""
    shard_layout: _ShardLayout = layout.value
    leaf_rows = shard_layout.leaf_rows.tolist()

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, row_count = [], 0
        for leaf in tree.value.best_leaves(query):
            if len(leaves) >= visits and row_count > k:
                break
            leaves.append(leaf)
            row_count += leaf_rows[leaf]
        return leaves

    for queries in (
        batch[start : start + _QUERY_BATCH_SIZE]
        for batch in batches
        for start in _get_batch_starts(batch)
    ):
        query_leaves = [
            select_leaves(query)
            for query in _to_matrix(queries, tree.value.centres.shape[1])
        ]
        leaves, query_indices = np.concatenate(query_leaves), np.repeat(
            np.arange(len(query_leaves)), list(map(len, query_leaves))
        )
        fanout = shard_layout.counts[leaves]
        shards, leaves, query_indices = (
            concat_ranges(shard_layout.firsts[leaves], fanout),
            leaves.repeat(fanout),
            query_indices.repeat(fanout),
        )
        order = np.lexsort([shards, query_indices])
        offsets = run_offsets(query_indices[order], shards[order])
        group_starts = order[offsets[:-1]]
        yield *queries.take(query_indices[group_starts]).columns, shards[
            group_starts
        ], to_list_array(leaves[order], offsets)


def _get_batch_starts(queries: pa.Table | pa.RecordBatch) -> range:
    return range(0, len(queries), _QUERY_BATCH_SIZE)


def _search_shard(k: int, dimension: int, probes: pa.Table, rows: pa.Table) -> Columns:
    """Score each leaf of a shard against the queries that visit it, and return the top ``k`` rows per query."""
    if not len(probes) or not len(rows):
        return [[]] * 4
    local_index = _InMemoryIndex.of(rows.sort_by("leaf"), dimension)
    results = []
    for start in _get_batch_starts(probes):
        queries = probes[start : start + _QUERY_BATCH_SIZE]
        vectors, leaves = (
            _to_matrix(queries, dimension),
            pc.list_flatten(queries["leaves"]).to_numpy(),
        )
        order = np.argsort(leaves, kind="stable")
        query_indices = np.repeat(
            np.arange(len(queries)), pc.list_value_length(queries["leaves"]).to_numpy()
        )[order]
        offsets = run_offsets(leaves[order])
        lows, highs = (
            np.searchsorted(local_index.leaves, leaves[order[offsets[:-1]]], side)
            for side in ("left", "right")
        )
        scores = np.full((len(queries), len(rows)), -np.inf)
        for leaf_queries, low, high in zip(
            np.split(query_indices, offsets[1:-1]), lows, highs
        ):
            scores[leaf_queries, low:high] = (
                vectors[leaf_queries] @ local_index.vectors[low:high].T
            )
        results.append(
            local_index.best(queries["vec_id"].to_numpy(), vectors, scores, k)
        )
    return [np.concatenate(column) for column in zip(*results)]


@dataclass(frozen=True)
class _InMemoryIndex:
    """An in-memory subset of the index rows."""

    ids: np.ndarray
    vectors: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimension: int) -> _InMemoryIndex:
        return cls(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows, dimension),
            rows["leaf"].to_numpy(),
        )

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, k: int
    ) -> Columns:
        """Return the top ``k`` rows per query, given approximate ``scores`` that are ``-inf`` for unvisited rows.

        Matrix multiplication may round differently even for identical vectors. All rows near or
        above the k-th score are therefore rescored with a left-to-right sum, which is deterministic
        across tasks.
        """
        max_norm = np.linalg.norm(self.vectors, axis=1).max()
        top_rows = [np.zeros(0, np.int64)]
        top_scores = [np.zeros(0)]
        for query_id, query, approx_scores in zip(query_ids, queries, scores):
            rows = np.flatnonzero((approx_scores > -np.inf) & (self.ids != query_id))
            if len(rows) > k:
                tolerance = _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(query)
                rows = rows[
                    approx_scores[rows]
                    >= np.partition(approx_scores[rows], -k)[-k] - tolerance
                ]
            exact_scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]
            order = np.lexsort([self.ids[rows], -exact_scores])[:k]
            top_rows.append(rows[order])
            top_scores.append(exact_scores[order])
        rows = np.concatenate(top_rows)
        result_query_ids = np.repeat(query_ids, list(map(len, top_rows[1:])))
        return (
            result_query_ids,
            self.ids[rows],
            np.concatenate(top_scores),
            self.leaves[rows],
        )
