"""Connected components and tree roots, each computed in O(log n) iterations.

Every iteration is checkpointed to shared scratch storage to truncate lineage and survive executor
loss. Only the final result is retained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import aggregate, project
from tallyhouse.operators.joins import lookup
from tallyhouse.session import freeing_steps, materialize, create_step_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges `(a, b)` to the representative node of its `component`.

    Each iteration merges every node into its lowest-hash neighbour, counting the node itself. This
    shrinks any graph, even a long chain, by a constant factor (randomised contraction: Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The first iteration ranks by
    ID instead, which immediately resolves components whose nodes are all adjacent to the minimum
    ID. Nodes with only self-loops are excluded.
    """
    output_folder = create_step_folder(edges.sparkSession)
    with freeing_steps():
        return materialize(_contract_graph(edges), output_folder)


def _contract_graph(edges: DataFrame) -> DataFrame:
    mappings: list[DataFrame] = []
    while not (edges := materialize(_normalize_edges(edges))).isEmpty():
        adjacency_df = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        rank_template = f"xxhash64({len(mappings)}, {{}})" if mappings else "0"
        node_rank, neighbour_rank = (
            f"struct({rank_template.format(c)}, {c} AS id)" for c in ("node", "other")
        )
        mapping_df = aggregate(
            adjacency_df,
            ["node"],
            component=f"min(least({node_rank}, {neighbour_rank})).id",
        )
        mappings.append(mapping_df)
        edges = (
            lookup(edges, project(mapping_df, a="node", merged_a="component"), "a")
            .transform(lookup, project(mapping_df, b="node", merged_b="component"), "b")
            .selectExpr("merged_a AS a", "merged_b AS b")
        )

    components = mappings.pop() if mappings else project(edges, node="a", component="b")
    for mapping_df in reversed(mappings):
        resolved_df = project(components, final="component", component="node")
        components = project(
            lookup(mapping_df, resolved_df, "component"),
            "node",
            component="coalesce(final, component)",
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def find_tree_roots(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find the root of each `id` by following `parent_id` within `scope` until no parent is found.

    Returns the scope columns, `id`, `depth` and `root` (the root's `label`, which must be non-null).
    `depth` and `root` are null for nodes in or leading into a cycle. Pointer jumping doubles the
    distance covered per iteration, so if one resolves no new roots, only such nodes remain.
    """
    output_folder = create_step_folder(nodes.sparkSession)
    with freeing_steps():
        return materialize(_traverse_to_roots(nodes, scope), output_folder)


def _traverse_to_roots(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    parents = project(nodes, *scope, parent_id="id", has_parent="true")
    state = materialize(
        project(
            lookup(nodes, parents, [*scope, "parent_id"]),
            *scope,
            "id",
            ancestor="parent_id",
            depth="if(has_parent, 1L, 0L)",
            root="if(has_parent, NULL, label)",
        )
    )
    resolved_df = state.filter("root IS NOT NULL")
    while _is_partially_matched(state, "root IS NULL"):
        unresolved_df = state.filter("root IS NULL")
        ancestors = resolved_df.union(unresolved_df).toDF(
            *scope, "ancestor", "next", "steps", "found"
        )
        joined_df = lookup(unresolved_df, ancestors, [*scope, "ancestor"])
        state = materialize(
            project(
                joined_df,
                *scope,
                "id",
                ancestor="next",
                depth="depth + steps",
                root="found",
            )
        )
        resolved_df = resolved_df.union(state.filter("root IS NOT NULL"))
    return project(
        resolved_df.union(state.filter("root IS NULL")),
        *scope,
        "id",
        "root",
        depth="if(root IS NULL, NULL, depth)",
    )


def _is_partially_matched(df: DataFrame, condition: str) -> bool:
    """Return whether some, but not all, rows satisfy `condition`."""
    return bool(
        df.selectExpr(f"bool_or({condition}) AND NOT bool_and({condition})").first()[0]
    )
