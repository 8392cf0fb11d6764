"""Connected components and chain resolution in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which keeps query plans short and limits
recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import exprs_to_columns
from snapledger.operators.skew import join_lookup
from snapledger.sources.workspace import ScratchSpace


def connected_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Takes edges as (``node``, ``other``). Root nodes have no row of their own in the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Neither step adds edges, and a node's neighbours are only
    aggregated with ``min``, so even a hub with a third of all edges causes no skew problems.
    """
    links_df = scratch.write(
        edges_df.filter("node <> other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS root")
        .distinct()
    )
    while not _is_star_forest(links_df):
        links_df = scratch.write(_small_star(links_df))
        links_df = scratch.write(_large_star(links_df))
    return links_df


def _get_min_roots(links_df: DataFrame, node_alias: str) -> DataFrame:
    return links_df.groupBy(expr(f"node AS {node_alias}")).agg(
        expr("min(root) AS least_root")
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Relink each node to its root's smallest root, if there is one."""
    return (
        join_lookup(links_df, _get_min_roots(links_df, "root"), ["root"])
        .selectExpr("node", "coalesce(least_root, root) AS root")
        .distinct()
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and all its other roots to its smallest root."""
    return (
        join_lookup(links_df, _get_min_roots(links_df, "node"), ["node"], "inner")
        .selectExpr("IF(root = least_root, node, root) AS node", "least_root AS root")
        .distinct()
    )


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    return (
        links_df.selectExpr("stack(2, node, true, root, false) AS (id, points)")
        .groupBy("id")
        .agg(*exprs_to_columns("bool_or(points) AS points", "count(*) AS links"))
        .filter("points AND links > 1")
        .isEmpty()
    )


def resolve_chains(links_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Follow acyclic links (a unique ``id``, ``next_id``, ``result``) to the end of their chain.

    Each link gets the ``result`` of the last link and ``hops``, the number of links followed
    including itself. Other columns are preserved. Pointer jumping doubles the distance covered
    in each iteration.
    """
    links_df = scratch.write(links_df.selectExpr("*", "1 AS hops"))
    while not links_df.filter("next_id IS NOT NULL").isEmpty():
        successors_df = links_df.selectExpr(
            "struct(next_id, result, hops) AS onward", "id AS next_id"
        )
        advanced_df = join_lookup(
            links_df.filter("next_id IS NOT NULL"), successors_df, ["next_id"]
        ).selectExpr(
            "* EXCEPT (next_id, result, hops, onward)",
            "onward.next_id",
            "IF(onward IS NULL, result, onward.result) AS result",
            "hops + coalesce(onward.hops, 0) AS hops",
        )
        links_df = scratch.write(
            links_df.filter("next_id IS NULL").unionByName(advanced_df)
        )
    return links_df
