"""Tests for load metrics, quarantine and the lookup cycle. All records and tokens are synthetic."""

from datetime import datetime

import pytest

from tallyhouse.plans.ad_details import refresh_ad_details
from tallyhouse.plans.load_runs import run_loads
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sources import feeds
from tests.support import FETCHED_AT, job_options, rows

LATER = datetime(2025, 3, 19, 9)
COUNT_COLUMNS = ("row_count", "inserted", "changed", "quarantined")


def test_only_new_values_and_removals_count_as_changes(spark, landing, warehouse):
    def run(**options):
        metrics_df = run_loads(
            spark,
            landing.path,
            ["pos_sources_load"],
            **options,
            **job_options(warehouse),
        )
        return rows(metrics_df, *COUNT_COLUMNS)[0]

    source_ids = ("same", "blank", "renamed", "gone")
    landing.add(
        feeds.SOURCE_RECORDS,
        [{"id": source_id} for source_id in source_ids],
        shop_id="1",
        name="A",
    )
    snapshot = [
        ("same", "A"),
        ("blank", None),
        ("renamed", "B"),
        ("new", "A"),
        ("new", "B"),
    ]
    records = [{"id": source_id, "name": name} for source_id, name in snapshot]
    landing.add(feeds.SOURCE_RECORDS, records, shop_id="1", fetched_at=LATER)
    assert run(end=FETCHED_AT) == (3, 3, 0, 0)
    assert run(end=LATER) == (7, 4, 0, 0)
    assert run(since=LATER) == (8, 1, 2, 0)
    assert run() == run(since=datetime(2030, 1, 1)) == (8, 0, 0, 0)


def test_failed_responses_are_quarantined_without_access_tokens(
    spark, landing, warehouse
):
    page = '{"id": "1", "access_token": "made-up-token"}'
    bodies = [
        page,
        page[:-1],
        None,
        {"error": {"code": 190, "message": "made-up-token"}},
        {},
    ]
    landing.add_bodies(feeds.PAGE_RESPONSES, bodies, team="A")
    for expected in ((1, 1, 0, 3), (1, 0, 0, 3)):
        metrics_df = run_loads(
            spark, landing.path, ["fb_pages_load"], **job_options(warehouse)
        )
        assert rows(metrics_df, *COUNT_COLUMNS) == [expected]
    quarantine_df = spark.read.parquet(f"{warehouse}/quarantine/fb_pages")
    assert rows(quarantine_df, "verdict", "error_code") == [
        ("error", 190),
        *[("unreadable", None)] * 2,
    ]
    assert "made-up" not in str(quarantine_df.collect())


def test_run_raises_on_write_failure_or_unknown_load(spark, landing, monkeypatch):
    monkeypatch.setattr(KeyedTable, "replace", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_loads(spark, landing.path, ["shops_load"])
    with pytest.raises(ValueError, match="not a load: daily_overview"):
        run_loads(spark, landing.path, ["daily_overview"])


def test_lookup_cycle_only_applies_responses_matching_its_requests(
    spark, landing, warehouse
):
    def add_responses(kind, team, *objects):
        bodies = [{item["id"]: item for item in objects}, "{cut"]
        landing.add_bodies(
            feeds.LOOKUP_RESPONSES, bodies, kind=kind, team=team, fetched_at=LATER
        )

    insight_fields = {
        "team": "A",
        "account_id": "act_1",
        "date_start": "2025-03-19",
        "spend": "1",
    }
    landing.add(
        feeds.SOCIAL_INSIGHT_RECORDS, [{"ad_id": n} for n in "123"], **insight_fields
    )
    landing.add_lookup(
        "ad", {"id": "1", "name": "one", "status": "ON"}, {"id": "2", "name": "two"}
    )
    tables = ("insights", "accounts", "campaigns", "adsets", "ads", "creatives")
    run_loads(
        spark,
        landing.path,
        [f"fb_{name}_load" for name in tables],
        **job_options(warehouse),
    )
    add_responses(
        "ad", "A", {"id": "1", "status": "OFF"}, {"id": "3", "creative": {"id": "c"}}
    )
    add_responses("ad", "A", {"id": "never asked for"})
    add_responses("ad", "B", {"id": "2", "name": "from another team"})
    add_responses("creative", "A", {"id": "c", "name": "new"})

    refreshed_df = refresh_ad_details(
        spark, landing.path, since=LATER, **job_options(warehouse)
    )
    assert rows(refreshed_df, "object_id", "outcome", "name", "status") == [
        ("1", "matched", "one", "OFF"),
        ("2", "unanswered", "two", None),
        ("3", "inserted", None, None),
        ("c", "inserted", "new", None),
    ]
    assert spark.read.parquet(f"{warehouse}/raw/fb_ad_ads").count() == 3
    requests_df = spark.read.parquet(f"{warehouse}/outbound/lookup_requests")
    assert rows(requests_df, "kind", "id_count") == [("ad", 3), ("creative", 1)]
