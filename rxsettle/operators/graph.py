"""Find chain roots and connected components in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, so losing an executor only requires
recomputing part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsettle.operators.joins import salted_lookup_join
from rxsettle.session import materialize, materialize_with_counts


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``.

    ``edges`` must be materialized and have a unique ``node`` column and a ``parent`` column. A root
    is a parent with no row of its own. Both results are null for nodes in or leading to a cycle.

    Uses pointer jumping: each iteration doubles the distance covered by every unresolved node.
    Depths are contiguous, so once an iteration resolves no nodes, all remaining ones are in or
    lead to cycles. Hot ancestor keys are salted.
    """
    unresolved = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS done"
    )
    resolved = unresolved.limit(0)
    while True:
        ancestors = unresolved.union(resolved).selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS next_depth",
            "done AS next_done",
        )
        updated, counts = materialize_with_counts(
            salted_lookup_join(unresolved, ancestors, ["root"], ["node"]).selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_done, true) AS done",
            ),
            settled="done",
            unsettled="NOT done",
        )
        resolved = resolved.union(updated.filter("done"))
        unresolved = updated.filter("NOT done")
        if not counts["settled"] or not counts["unsettled"]:
            return resolved.union(unresolved).selectExpr(
                "node", "IF(done, root, NULL) AS root", "IF(done, depth, NULL) AS depth"
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each linked ``node`` in undirected ``edges`` (``a``, ``b``).

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration relabels every node with the lowest-hash node among itself and
    its neighbours, then drops self-loops. Labels are chosen by aggregation and applied with a
    salted join, so no task receives all neighbours of a high-degree node.
    """
    edges, counts = materialize_with_counts(_distinct_edges(edges), edges="true")
    label_mappings = []
    while counts["edges"]:
        mapping = materialize(_contraction_labels(edges, seed=len(label_mappings)))
        label_mappings.append(mapping)
        for endpoint, other_endpoint in ("ab", "ba"):
            endpoint_labels = mapping.withColumnRenamed("node", endpoint)
            edges = salted_lookup_join(
                edges,
                endpoint_labels,
                [endpoint],
                [other_endpoint],
                "inner",
                sizes=endpoint_labels,
            )
            edges = edges.drop("group_size").withColumnRenamed(
                "label", f"new_{endpoint}"
            )
        edges = edges.selectExpr("new_a AS a", "new_b AS b")
        edges, counts = materialize_with_counts(_distinct_edges(edges), edges="true")

    labels = edges.limit(0).selectExpr("a AS node", "b AS label")
    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        # Only a node and its neighbours can use it as a label, so its degree bounds the group size.
        sizes = mapping.selectExpr("node AS label", "group_size")
        joined = salted_lookup_join(
            mapping, final_labels, ["label"], ["node"], sizes=sizes
        )
        labels = joined.selectExpr("node", "coalesce(final, label) AS label")
    return labels


def _contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    label = F.min("offer")["name"].alias("label")
    degree = F.count("*").alias("group_size")
    return candidates.groupBy("node").agg(label, degree)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
