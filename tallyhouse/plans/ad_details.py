"""Request campaign, ad set, ad and creative details, and upsert the responses."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.operators.frames import passthrough_columns, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import worklists
from tallyhouse.plans.loads.lookups import ADS, ADSETS, CAMPAIGNS, CREATIVES
from tallyhouse.plans.workspace import Converter, Workspace
from tallyhouse.session import materialize, run_concurrently

LOOKUP_LOADS = {
    "campaign": CAMPAIGNS,
    "adset": ADSETS,
    "ad": ADS,
    "creative": CREATIVES,
}
_REFRESH_STAGES = (("campaign", "adset", "ad"), ("creative",))
"""Creatives run last because the refreshed ads determine which ones to request."""


def refresh_ad_details(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Request ad details that are missing or in use today, and upsert the landed responses.

    Each stage builds its work lists from the current golden tables and writes the requests to
    `outbound/lookup_requests`. Of the responses fetched since `since`, only records matching a
    requested kind, team and id are loaded. Returns each requested object with its current values
    and an `outcome` of `inserted`, `matched` or `unanswered`.
    """
    workspace = Workspace(spark, landing, **options)
    outcomes = []
    for kinds in _REFRESH_STAGES:
        wanted = materialize(worklists.get_lookup_objects(workspace, kinds))
        worklists.write_lookup_requests(workspace, wanted, kinds)
        load_tasks = (
            partial(_load_lookup_responses, workspace, kind, wanted) for kind in kinds
        )
        outcomes += run_concurrently(spark, load_tasks)
    return reduce(DataFrame.union, outcomes)


def _load_lookup_responses(
    workspace: Workspace, kind: str, wanted: DataFrame
) -> DataFrame:
    load, id_col = LOOKUP_LOADS[kind], f"{kind}_id"
    request_key = ["team", id_col]
    ids = project(
        wanted.filter(f"kind = {literal(kind)}"), "team", **{id_col: "object_id"}
    )
    requested = materialize(
        lookup(ids, project(workspace.golden(load), id_col, known="true"), id_col)
    )

    def with_request_filter(convert: Converter) -> Converter:
        return lambda df, settings: lookup(
            convert(df, settings), requested, request_key, "semi"
        )

    filtered_load = replace(
        load,
        typed=with_request_filter(load.typed),
        as_delivered=with_request_filter(load.as_delivered),
    )
    responses = workspace.fetched_since(workspace.landed(load.feed))
    workspace.load(filtered_load, responses)

    matched_responses = filtered_load.as_delivered(responses, workspace.settings)
    response_keys = project(matched_responses, *request_key, answered="true").distinct()
    objects = project(
        workspace.golden(load), id_col, "status", "account_id", name=f"{kind}_name"
    )
    return project(
        lookup(lookup(requested, response_keys, request_key), objects, id_col),
        kind=literal(kind),
        team="team",
        object_id=id_col,
        outcome="if(answered, if(known, 'matched', 'inserted'), 'unanswered')",
        **passthrough_columns("name", "status", "account_id"),
    )
