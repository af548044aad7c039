"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is written to a scratch table, which truncates lineage and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.schema import union_by_name
from tillhouse.operators.skew import allow_skew_split
from tillhouse.scratch import Workspace, materialize, materialize_with_metrics


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root``, the first ancestor without a parent, given one ``parent`` per ``node``.

    ``depth`` is the number of edges to the root. Both are null if the path leads into a cycle. Uses pointer
    jumping: each iteration advances unresolved nodes to their ancestor's ancestor, doubling the distance covered.
    """
    pending = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    depth_limit = 1
    while True:
        ancestors = union_by_name([pending, *resolved]).toDF(
            "root", "next_root", "further", "next_arrived"
        )
        updated = pending.join(ancestors, "root", "left").selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(further, 0) AS depth",
            "coalesce(next_arrived, true) AS arrived",
        )
        updated, metrics = materialize_with_metrics(
            updated,
            walking=F.expr("count_if(NOT arrived)"),
            deepest=F.expr("max(if(arrived, depth, 0))"),
        )
        resolved.append(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
        # Each iteration resolves all depths up to depth_limit. If no node is that deep, the rest lead into cycles.
        if not metrics["walking"] or metrics["deepest"] < depth_limit:
            return union_by_name([*resolved, pending.select("node")]).drop("arrived")
        depth_limit = 2 * depth_limit + 1


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each connected node, given undirected ``edges`` between ``node`` and ``neighbour``.

    A component is identified by one of its nodes. Each iteration merges every node into the lowest-hash node
    among itself and its neighbours, so the graph shrinks by a constant factor regardless of topology
    (randomised contraction; Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Workspace(edges.sparkSession) as workspace:
        contractions = []
        edges, edge_count = _materialize_edges(edges, workspace)
        while edge_count or not contractions:
            leaders = allow_skew_split(_leaders(edges, seed=len(contractions)))
            contractions.append(leaders)
            merged = edges.join(leaders, "node").join(
                leaders.toDF("neighbour", "other_leader"), "neighbour"
            )
            edges, edge_count = _materialize_edges(
                merged.selectExpr("leader AS node", "other_leader AS neighbour"),
                workspace,
            )

        components = contractions.pop().withColumnRenamed("leader", "component")
        for leaders in reversed(contractions):
            leader_components = leaders.join(
                components.withColumnRenamed("node", "leader"), "leader", "left"
            )
            components = leader_components.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return materialize(components)


def _materialize_edges(edges: DataFrame, workspace: Workspace) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("node <> neighbour").selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    materialized, metrics = workspace.store_and_measure(
        canonical_edges.distinct(), edges=F.count("*")
    )
    return materialized, metrics["edges"]


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        f"struct(xxhash64({column}, {seed}) AS rank, {column} AS name)"
        for column in ("node", "neighbour")
    ]
    candidates = edges.selectExpr(
        "explode(array(node, neighbour)) AS member",
        f"least({', '.join(endpoints)}) AS offer",
    )
    return candidates.groupBy(F.col("member").alias("node")).agg(
        F.min("offer")["name"].alias("leader")
    )
