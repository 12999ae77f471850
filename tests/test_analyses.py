"""Unit tests for analyses and audits, using synthetic rows and hand-computed expected results."""

from datetime import date, datetime

from tallyhouse.plans.analyses import (
    advertising,
    blind_spots,
    buyers,
    expenses,
    fulfilment,
    products,
    quality,
    references,
    targets,
    topups,
)
from tallyhouse.plans.loads.orders import MILESTONE_TRANSITIONS
from tallyhouse.settings import SAMPLE_SETTINGS
from tallyhouse.sources import feeds
from tests.support import utc_ms, rows

ALWAYS_VALID = {"Từ ngày": 0, "Đến ngày": utc_ms(2099, 1, 1)}


def test_buyer_identities_link_transitively_and_ignore_placeholders(spark, landing):
    contacts = {
        "first": ("090-1", '{"id":"a"}'),
        "new phone": ("0902", '{"id":"a"}'),
        "new id": ("(090) 2", '{"id":"b"}'),
        "no phone": ("None", '{"id":"b"}'),
        "id like a phone": ("000", '{"id":"0901"}'),
        "blank": ("000", '{"id":""}'),
        "not json": (None, "{'id': 'a'}"),
        "more than json": (None, '{"id":"a"},"b":2'),
    }
    orders = [
        {"id": n, "bill_phone_number": p, "customer": c}
        for n, (p, c) in contacts.items()
    ]
    landing.add(feeds.ORDER_RECORDS, orders, shop_id="1")
    groups_df = buyers.buyer_identity_groups(spark, landing.path)
    assert {
        order_id: tuple(rest) for order_id, *rest in rows(groups_df.drop("shop_id"))
    } == {
        "first": (10, 4, False),
        **dict.fromkeys(["new phone", "new id", "no phone"], (10, 4, True)),
        "id like a phone": (50, 1, False),
        "blank": (60, 1, False),
        "not json": (70, 1, False),
        "more than json": (80, 1, False),
    }


def test_period_conflicts_use_max_end_of_preceding_periods(spark):
    periods = spark.sql("""SELECT 'rate' dimension, 'USD' subject, * FROM VALUES
        ('long', 1, 10), ('inside', 2, 3), ('across', 5, 12), ('touching', 12, 14),
        ('after a gap', 15, 16), ('reversed', 9, 9), ('endless', 20, NULL)
        t(record_id, from_at, until_at)""")
    assert rows(
        quality.find_period_conflicts(periods).drop("dimension", "subject")
    ) == [
        ("across", "overlap", 5, 10),
        ("after a gap", "gap", 14, 15),
        ("endless", "invalid", 20, None),
        ("inside", "overlap", 2, 3),
        ("reversed", "invalid", 9, 9),
    ]


def test_wait_times_use_latest_history_sorted_by_timestamp(spark, landing):
    def entry(old, new, hh_mm):
        return {
            "status": {"old": old, "new": new},
            "updated_at": f"2025-03-01T{hh_mm}:00",
        }

    history = [
        entry(1, 2, "03:30"),
        None,
        entry(0, 1, "99:00"),
        entry(None, 0, "01:00"),
    ]
    versions = [
        {"histories": [entry(5, 6, "01:00")]},
        {"histories": history},
        {"histories": None},
    ]
    landing.add(feeds.ORDER_RECORDS, versions, shop_id="1", id="7")
    result = fulfilment.order_status_transitions(spark, landing.path)
    assert rows(result, "old_status", "new_status", "max_wait_hours") == [
        (None, 0, None),
        (1, 2, 2.5),
    ]


def test_order_is_counted_once_per_tag_group(spark):
    orders = spark.sql(
        """SELECT 's' shop_id, * FROM VALUES ('a', NULL, array(1L, 2L, 2L)),
        ('b', 6, array(2L, 9L)), ('c', 1, array()) t(order_id, status, tags_id)"""
    )
    tags = spark.sql(
        "SELECT 's' shop_id, * FROM VALUES (1, 7), (2, 7), (1, 8) t(tag_id, group_id)"
    )
    summary = fulfilment.summarize_tag_groups(orders, tags, SAMPLE_SETTINGS).drop(
        "shop_id"
    )
    assert rows(summary) == [(None, 1, 1, 0.0), (7, 2, 2, 0.5), (8, 1, 1, 1.0)]


def test_rollup_distinguishes_null_ids_from_subtotals(spark):
    insights = spark.sql(
        """SELECT 'a' account_id, 'c' campaign_id, 'ad' ad_id, *, 0d impressions,
        1d clicks, double(NULL) messaging_first_reply, 1d video_p100_watched, 4d video_play
        FROM VALUES ('set', 1d), (NULL, 2d) t(adset_id, spend)"""
    )
    totals = advertising.compute_campaign_totals(insights)
    assert rows(totals, "level", "adset_id", "ad_count", "spend") == [
        ("account", None, 1, 3.0),
        ("adset", None, 1, 2.0),
        ("adset", "set", 1, 1.0),
        ("campaign", None, 1, 3.0),
    ]
    assert set(rows(totals, "ctr", "cost_per_reply", "video_completion")) == {
        (None, None, 0.25)
    }


def test_month_to_date_sales_reset_at_local_month_start(spark):
    goals = spark.sql(
        """SELECT 'A' team, 0L kpi_sales, 10L kpi_expense,
        explode(sequence(TIMESTAMP_NTZ'2025-02-26 17:00', TIMESTAMP_NTZ'2025-02-28 17:00')) date"""
    )
    actuals = spark.sql("""SELECT 'A' team, 5d sales, 1 closed, 1L weight, 4d spend,
        explode(sequence(DATE'2025-02-26', DATE'2025-03-01')) date""")
    result = targets.compute_team_attainment(goals, actuals, actuals, SAMPLE_SETTINGS)
    assert rows(
        result, "date", "month_to_date_sales", "sales_attainment", "budget_use"
    ) == [
        (date(2025, 2, 27), 5.0, None, 0.4),
        (date(2025, 2, 28), 10.0, None, 0.4),
        (date(2025, 3, 1), 5.0, None, 0.4),
    ]


def test_lateness_thresholds_are_inclusive_and_refetches_are_deduplicated(
    spark, landing
):
    times = ["19T11:35:00", "19T11:34:59", "16T11:55:00", "16T11:54:59", "unknown"]
    versions = [{"updated_at": f"2025-03-{time}"} for time in times]
    for fetched_at in (datetime(2025, 3, 20, 12), datetime(2025, 3, 19, 12)):
        landing.add(feeds.ORDER_RECORDS, versions, shop_id="1", fetched_at=fetched_at)
    lateness = blind_spots.order_version_lateness(spark, landing.path)
    assert rows(lateness.drop("max_delay_hours")) == [("1", 5, 1, 2, 1, 1)]


def land_sales(landing, *orders):
    """Land orders (10 VND by default) and two VND exchange rates, one set to 1 and one blank."""
    blank = {"Tiền tệ": "VND", **ALWAYS_VALID}
    landing.add_sheet(
        feeds.SETUP_SHEETS, "exchange_rates", a=blank | {"Tỉ giá VND": 1}, b=blank
    )
    amounts = {
        "cod": "10",
        "transfer_money": "0",
        "fee_marketplace": "0",
        "order_currency": "VND",
    }
    defaults = {"shop_id": "1", "inserted_at": "2025-03-01T00:00:00"}
    landing.add(feeds.ORDER_RECORDS, orders, **defaults, **amounts)


def test_amount_is_unconverted_only_if_no_rate_yields_a_value(spark, landing):
    foreign = {"id": "foreign", "order_currency": "XXX"}
    blank = {"id": "blank", "transfer_money": "?"}
    land_sales(
        landing,
        {"id": "fine"},
        foreign,
        blank,
        {**foreign, "id": "cancelled", "status": 6},
    )
    landing.add(feeds.SOCIAL_ACCOUNT_RECORDS, [{"id": "a", "currency": "VND"}])
    reports = [
        ("fine", "a", "5"),
        ("fine", "a", "?"),
        ("idle", "a", "0"),
        ("lost", "b", "7"),
    ]
    reports += [("blank", "a", "?"), ("blank", "a", None)]
    records = [
        dict(zip(("ad_id", "account_id", "spend"), report)) for report in reports
    ]
    landing.add(feeds.SOCIAL_INSIGHT_RECORDS, records, date_start="2025-03-01")
    assert rows(blind_spots.unconverted_money(spark, landing.path).drop("date")) == [
        ("sales", "VND", "missing amount", 1, 10.0),
        ("sales", "XXX", "no rate", 1, 10.0),
        ("spend", None, "no currency", 1, 7.0),
        ("spend", "VND", "missing amount", 1, None),
    ]


def test_disputed_order_is_counted_once_with_duplicate_marketer_rows(spark, landing):
    land_sales(landing, {"id": "1", "p_utm_source": "link", "marketer": {"fb_id": "7"}})
    link = {"Team": "A", "Last Modified Date": utc_ms(2025, 3, 19)}
    marketer = {"marketer_id": "7", "Team": "B"}
    landing.add_sheet(feeds.WORK_SHEETS, "utm_links", link=link)
    landing.add_sheet(feeds.WORK_SHEETS, "marketers", first=marketer, second=marketer)
    disputes = blind_spots.attribution_disputes(spark, landing.path)
    assert rows(disputes) == [("A", "utm", "B", "marketer", 1, 10.0)]


def test_employee_attainment_sums_closed_orders_across_marketer_ids(spark):
    day = "TIMESTAMP_NTZ'2025-02-28 17:00' date"
    assigned = spark.sql(f"SELECT 'a' employee, {day}, 200L kpi_sales")
    self_set = spark.sql(
        f"SELECT explode(array('a', 'idle')) email, {day}, 50d kpi_sales"
    )
    marketers = spark.sql("SELECT explode(array('1', '1', '2')) marketer_id, 'a' email")
    orders = spark.sql("""SELECT 's' shop_id, DATE'2025-03-01' date, * FROM VALUES
        ('x', '1', 30d, 1), ('y', '2', 20d, 1), ('z', '2', 99d, 0)
        t(order_id, marketer_id, sales, closed)""")
    result = targets.compute_employee_attainment(
        assigned, self_set, marketers, orders, SAMPLE_SETTINGS
    )
    assert rows(result.drop("date")) == [
        ("a", 200, 50.0, 2, 50.0, 0.25),
        ("idle", None, 50.0, 0, 0.0, None),
    ]


def test_link_performance_includes_spend_from_both_ad_networks(spark):
    insights = spark.sql(
        """SELECT explode(array('1', '2', 'unlinked')) ad_id, 'a' account_id,
        DATE'2025-03-01' date, 2d spend"""
    )
    ads = spark.sql("SELECT explode(array('1', '2')) ad_id, 'c' creative_id")
    creatives = spark.sql("SELECT 'c' creative_id, 'used' utm_source")
    accounts = spark.sql("SELECT 'a' id, 'B' team, 'USD' currency")
    rates = spark.sql("""SELECT 'USD' currency, 10d exchange_rate_to_vnd,
        TIMESTAMP_NTZ'2025-01-01' from_at, TIMESTAMP_NTZ'2026-01-01' until_at""")
    result = advertising.compute_link_performance(
        spark.sql("SELECT explode(array('used', 'unused')) utm_source, 'A' team"),
        advertising.sum_social_spend_by_link(insights, ads, creatives, accounts, rates),
        spark.sql("SELECT explode(array('used', 'unknown')) utm_source, 10d spend"),
        spark.sql("""SELECT 's' shop_id, id order_id, 'used' p_utm_source, 100d sales,
            int(id > 0) closed FROM range(3)"""),
    )
    assert rows(result) == [
        ("unused", "A", 0.0, 0.0, 0, 0, 0.0, 1.0),
        ("used", "A", 40.0, 10.0, 3, 2, 200.0, 0.25),
    ]


def test_budget_pacing_is_daily_and_cumulative_and_null_without_budget(spark):
    insights = spark.sql(
        """FROM VALUES ('a', 1, 2d), ('a', 1, 3d), ('a', 3, 15d), ('free', 1, 1d),
        (NULL, 1, 9d) t(adset_id, date, spend)"""
    )
    adsets = spark.sql("""FROM VALUES ('a', 10d, 100d), ('free', 0d, NULL)
        t(adset_id, daily_budget, lifetime_budget)""")
    pacing = advertising.compute_budget_pacing(insights, adsets)
    assert rows(
        pacing, "adset_id", "date", "spend_to_date", "daily_use", "lifetime_use"
    ) == [
        ("a", 1, 5.0, 0.5, 0.05),
        ("a", 3, 20.0, 1.5, 0.2),
        ("free", 1, 1.0, None, None),
    ]


def test_carrier_funnel_groups_by_local_shipment_week(spark):
    def time_expr(name):
        return (
            f"TIMESTAMP_NTZ'2025-03-02 17:00' + make_dt_interval(0, {name}) AS {name}"
        )

    times = ", ".join(map(time_expr, MILESTONE_TRANSITIONS))
    names = ", ".join(MILESTONE_TRANSITIONS)
    orders = spark.sql(
        f"""SELECT 'c' partner_name, array(tag) tags_id, {times}
        FROM VALUES (1, -1, 5, NULL, NULL, 9), (1, 0, 10, NULL, NULL, NULL), (1, 4, 2, 8, 9, NULL),
            (64, 0, 1, NULL, NULL, NULL), (1, NULL, 1, NULL, NULL, NULL) t(tag, {names})"""
    )
    assert rows(fulfilment.compute_carrier_funnel(orders, SAMPLE_SETTINGS)) == [
        ("c", date(2025, 2, 24), 1, 1, 0, 0, 1, 0.0, 6.0),
        ("c", date(2025, 3, 3), 2, 2, 1, 1, 0, 0.5, 10.0),
    ]


def test_top_return_reasons_use_share_of_all_returns_and_break_ties_by_name(spark):
    orders = spark.sql(
        """SELECT 's' shop_id, array(1) tags_id, '' returned_reason_detail, *
        FROM VALUES (4, 'z'), (5, 'z'), (15, 'b'), (5, 'a'), (3, 'b') t(status, returned_reason)"""
    )
    top_reasons = fulfilment.get_top_return_reasons(orders, SAMPLE_SETTINGS, 2)
    assert rows(top_reasons) == [("s", 1, "z", "", 2, 0.5), ("s", 2, "a", "", 1, 0.25)]


def test_funding_balance_counts_only_approved_topups_in_account_currency(spark):
    requests = spark.sql(
        """SELECT 'main ' account_name, TIMESTAMP_NTZ'2025-03-04 17:00' date, *
        FROM VALUES ('1', 'Approved', 'USD', 50d), ('2', 'Rejected', 'USD', 1d),
            ('3', 'Approved', 'VND', 2d) t(request_no, status, currency, amount)"""
    )
    accounts = spark.sql("SELECT 'a' id, 'Main' name, 'USD' currency")
    spend = spark.sql(
        """SELECT 'a' account_id, DATE'2025-03-03' + int(id) date, 10d spend
        FROM range(3)"""
    )
    assert rows(
        topups.compute_funding_balance(requests, accounts, spend, SAMPLE_SETTINGS)
    ) == [
        ("a", date(2025, 3, 3), 0.0, 20.0, 0.0, 20.0),
        ("a", date(2025, 3, 5), 50.0, 10.0, 50.0, 30.0),
    ]


def test_restatement_drift_compares_first_and_last_report_after_day_end(spark, landing):
    reports = [
        ("moved", 1, "1"),
        ("moved", 2, "5"),
        ("moved", 4, "7"),
        ("moved", 5, "?"),
    ]
    for ad_id, day, spend in [*reports, ("steady", 2, "3"), ("steady", 9, "3")]:
        record = {"ad_id": ad_id, "spend": spend, "fetched_at": datetime(2025, 3, day)}
        landing.add(
            feeds.SOCIAL_INSIGHT_RECORDS,
            [record],
            account_id="a",
            date_start="2025-03-01",
        )
    drift = quality.insight_restatement_drift(spark, landing.path)
    assert rows(drift) == [("a", 2, 1, 8.0, 10.0, 3)]


def test_value_audit_separates_missing_from_unparseable_and_skips_duplicates(
    spark, landing
):
    amounts = [(1, "5"), (2, None), (4, "NaN"), (3, "1,5"), (3, "1,5")]
    versions = [{"seq": seq, "cod": cod} for seq, cod in amounts]
    landing.add(feeds.ORDER_RECORDS, versions, shop_id="1")
    audit = quality.order_value_audit(spark, landing.path)
    assert rows(audit.filter("field_name IN ('cod', 'updated_at')")) == [
        ("1", "cod", 4, 1, 2, "1,5"),
        ("1", "updated_at", 4, 4, 0, None),
    ]


def test_expenses_are_deduplicated_to_latest_row(spark):
    approvals = spark.sql(
        """SELECT 'A' team, 'VND' currency, request_no, record_id, assignee,
        amount, status, TIMESTAMP_NTZ'2025-02-28 17:00' + make_dt_interval(0, hours) date
        FROM VALUES ('1', 'r1', 'x', 100d, 0, 'Approved'), ('1', 'r1', 'y', 5d, 0, 'Approved'),
        ('1', 'r1', NULL, 6d, 0, 'Approved'), ('1', 'r9', 'a', 7d, -1, 'Approved'),
        (NULL, 'r2', 'x', 20d, 1, 'Approved'), (NULL, 'r3', 'y', NULL, 1, 'Approved'),
        ('2', 'r4', 'x', 9d, -1, 'Approved'), ('3', 'r5', 'x', 8d, 0, 'approved')
        t(request_no, record_id, assignee, amount, hours, status)"""
    )
    assert rows(expenses.compute_monthly_expenses(approvals, SAMPLE_SETTINGS)) == [
        ("A", date(2025, 2, 1), "VND", 1, 0, 9.0),
        ("A", date(2025, 3, 1), "VND", 3, 1, 120.0),
    ]


def test_products_are_ranked_by_closed_units_and_share_a_rank_when_tied(spark, landing):
    items = {
        None: '[{"sku":"a","name":"z","quantity":"1.5"},{"sku":"a","name":"y","quantity":1},7]',
        3: '[{"sku":"b","quantity":3},{"quantity":"many"}]',
        6: '[{"sku":"b","quantity":9}]',
        1: '{"sku":"a","quantity":9}',
        2: '[{"sku":"a","quantity":9}',
    }
    orders = [
        {"id": f"o{status}", "status": status, "items": raw}
        for status, raw in items.items()
    ]
    landing.add(
        feeds.ORDER_RECORDS, orders, shop_id="1", inserted_at="2025-03-02T17:00:00"
    )
    demand = products.product_demand_weekly(spark, landing.path).filter(
        "week_start = '2025-03-03'"
    )
    assert rows(demand.drop("shop_id", "week_start")) == [
        (None, None, 1, 1, 0, 0, 3),
        ("a", "y", 1, 1, 0, 3, 1),
        ("b", None, 2, 1, 0, 3, 1),
    ]


def test_cohort_is_week_of_first_closed_order(spark):
    orders = spark.sql("""SELECT 's' shop_id, DATE'2025-03-03' + day date, * FROM VALUES
        ('a', 1, 0, 10d, 1), ('a', 1, 0, 30d, 1), ('b', 2, 6, NULL, 1), ('c', 1, 14, 4d, 1),
        ('d', 1, 15, 6d, 1), ('e', 3, 0, 1d, 0), ('f', 3, 7, 5d, 1)
        t(order_id, buyer_seq, day, sales, closed)""")
    order_buyers = orders.select("shop_id", "order_id", "buyer_seq").distinct()
    assert rows(
        buyers.compute_cohort_retention(orders.drop("buyer_seq"), order_buyers)
    ) == [
        (date(2025, 3, 3), 0, 2, 2, 2, 30.0, 1.0, 15.0),
        (date(2025, 3, 3), 2, 2, 1, 2, 10.0, 0.5, 20.0),
        (date(2025, 3, 10), 0, 1, 1, 1, 5.0, 1.0, 5.0),
    ]


def test_unmatched_values_suggest_min_normalized_match_of_same_kind(spark):
    used = spark.sql("""SELECT 'job' job, 'c' column_name, 'team' kind,
        explode(array('Một', 'mot ', 'mot ', ' mot', '', NULL)) value""")
    known = spark.sql(
        """FROM VALUES ('team', 'Một'), ('team', 'MỘT'), ('team', 'MỘT'), ('shop', '')
        t(kind, value)"""
    )
    assert rows(
        references.find_unmatched_values(used, known).drop("job", "column_name")
    ) == [
        ("", 1, None),
        (" mot", 1, None),
        ("mot ", 2, "MỘT"),
    ]
