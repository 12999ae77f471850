"""Resolve each order source to the root sales channel of its hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import project
from tallyhouse.operators.graphs import find_tree_roots
from tallyhouse.plans.loads.shop_lists import SOURCES
from tallyhouse.plans.workspace import Workspace


def resolve_root_channels(sources: DataFrame) -> DataFrame:
    nodes = project(sources, "shop_id", "id", "parent_id", label="struct(id, name)")
    return project(
        find_tree_roots(nodes, scope=["shop_id"]),
        "shop_id",
        source_id="id",
        root_id="root.id",
        root_name="root.name",
        depth="int(depth)",
        in_loop="root IS NULL",
    )


def source_tree_roots(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Find each order source's root channel and flag cycles in the parent links."""
    return resolve_root_channels(Workspace(spark, landing, **options).golden(SOURCES))
