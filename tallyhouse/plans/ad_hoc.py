"""Ad hoc SQL queries over the golden tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import quoted
from tallyhouse.plans.refresh import LOAD_JOBS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.keyed import KeyedTable

ORDERS_BY_REGION_AND_STATUS = """
    SELECT region, delivery_status, count(*) AS order_count, count(DISTINCT shop_id) AS shop_count
    FROM pos_orders
    LEFT JOIN (SELECT DISTINCT shop_id, region FROM shops) USING (shop_id)
    WHERE order_date BETWEEN :from_day AND :to_day
    GROUP BY region, delivery_status
"""


def query_golden(
    workspace: Workspace, statement: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run a SQL statement that references golden tables by name and parameters as `:name`.

    Parameters are bound as values. Only tables whose names appear in the statement are read. They
    are registered as temporary views, which are dropped once the statement is resolved.
    """
    spark = workspace.spark
    tokens = set(re.findall(r"\w+", statement.lower()))
    loads = {load.name: load for load in LOAD_JOBS}
    stored_tables = Folder(spark, workspace.warehouse).names("golden")
    with ExitStack() as cleanup:
        for name in {*stored_tables, *(loads if workspace.is_trial else ())}:
            if name.lower() in tokens:
                load = loads.get(name)
                table = KeyedTable(spark, workspace.path("golden", name))
                df = workspace.golden(load) if load else table.read()
                metadata_cols = (
                    column for column in df.columns if column.startswith("_")
                )
                df.drop(*metadata_cols).createTempView(quoted(name))
                cleanup.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement, args=dict(parameters))


def run_sql(
    spark: SparkSession,
    landing: str,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    **options,
) -> DataFrame:
    """Run a parameterised Spark SQL statement against the golden tables."""
    return query_golden(
        Workspace(spark, landing, **options), statement, parameters or {}
    )


def orders_by_region(
    spark: SparkSession, landing: str, days: int = 28, **options
) -> DataFrame:
    """Count orders by region and delivery status over the last `days` days, including today."""
    workspace = Workspace(spark, landing, **options)
    date_range = {
        "from_day": workspace.settings.days_ago(days - 1),
        "to_day": workspace.settings.today,
    }
    return query_golden(workspace, ORDERS_BY_REGION_AND_STATUS, date_range)
