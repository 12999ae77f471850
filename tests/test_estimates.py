"""Compare approximate aggregates with exact results and evaluate models on holdout data."""

import math
from datetime import date

import numpy as np
import pytest

from tallyhouse.models import return_risk, spend_forecast
from tallyhouse.plans.analyses import buyers, fulfilment
from tallyhouse.plans.loads import expected_sql as loads_sql
from tallyhouse.plans.loads.social import SOCIAL_INSIGHTS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize
from tallyhouse.sources import feeds
from tests.support import assert_matches_sql, assert_same_frames, connect_duckdb, rows

MONDAY = date(2025, 3, 17)


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def test_approx_distinct_buyers_are_within_five_percent(spark, large):
    exact = connect_duckdb(large).sql(f"""
        SELECT shop_id, week, count(*), count(DISTINCT phone) FROM (
            SELECT shop_id, date_trunc('week', inserted_at + INTERVAL 7 HOUR)::DATE AS week,
                regexp_replace(bill_phone_number, '[^0-9]', '', 'g') AS phone
            FROM ({loads_sql.ORDERS}))
        WHERE week IS NOT NULL AND trim(phone, '0') != ''
        GROUP BY ROLLUP (shop_id, week) ORDER BY ALL NULLS FIRST""")
    approx_rows = rows(buyers.approx_distinct_buyers(spark, large).drop("level"))
    for approx_row, exact_row in zip(approx_rows, exact.fetchall(), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=2)


def test_delivery_quantile_rank_error_is_within_one_percent(spark, large):
    exact = connect_duckdb(large).sql(f"""
        SELECT partner_name, province_id, list_sort(list(epoch(receive_time - sent_time) / 3600))
        FROM ({loads_sql.ORDERS}) WHERE receive_time >= sent_time
        GROUP BY ALL ORDER BY ALL NULLS FIRST""")
    approx_rows = rows(fulfilment.approx_delivery_quantiles(spark, large))
    for approx_row, (*group, hours) in zip(approx_rows, exact.fetchall(), strict=True):
        n = len(hours)
        assert approx_row[:3] == (*group, n)
        for q, estimate in zip((0.5, 0.9, 0.99), approx_row[3:]):
            low = max(math.floor((q - 0.01) * n), 1)
            high = min(math.ceil((q + 0.01) * n), n)
            assert hours[low - 1] <= estimate <= hours[high - 1]


def test_return_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, large):
    scores = return_risk.return_risk_model(spark, large)
    holdout_sql = f"""SELECT shop_id, order_id,
            CASE WHEN status IN (4, 5, 15) THEN 1 WHEN status IN (3, 16) THEN 0 END AS label
        FROM ({loads_sql.ORDERS}) WHERE inserted_at >= '2025-03-04' AND sent_time IS NOT NULL"""
    assert_matches_sql(
        scores.filter("risk BETWEEN 0 AND 1").drop("risk"), holdout_sql, large
    )
    label, risk = np.array(rows(scores.dropna(), "label", "risk")).T
    area_under_roc = (risk[label == 1][:, None] > risk[label == 0]).mean()
    assert area_under_roc >= 0.68
    assert risk.mean() == pytest.approx(label.mean(), abs=0.04)


def test_orders_are_scored_without_training_data(spark, landing):
    sent = [{"status": {"new": 2}, "updated_at": "2025-03-10T00:00:00"}]
    orders = [{"id": "blank"}, {"id": "free", "total_price": "0"}]
    landing.add(
        feeds.ORDER_RECORDS, orders, inserted_at="2025-03-09T00:00:00", histories=sent
    )
    scores = return_risk.return_risk_model(spark, landing.path)
    assert rows(scores, "order_id", "label", "risk") == [
        ("blank", None, 0.5),
        ("free", None, 0.5),
    ]


def test_spend_forecast_outperforms_naive_baseline(spark, large):
    forecasts = spend_forecast.funding_spend_forecast(spark, large)
    spend_sql = f"""SELECT account_id, sum(spend) FILTER (date < '2025-03-17') AS lookback_spend,
            coalesce(sum(spend) FILTER (date >= '2025-03-17'), 0) AS actual_spend
        FROM ({loads_sql.SOCIAL_INSIGHTS}) WHERE date BETWEEN '2025-03-14' AND '2025-03-18'
        GROUP BY account_id HAVING lookback_spend > 0"""
    assert_matches_sql(forecasts.drop("forecast_spend"), spend_sql, large)
    lookback, actual, forecast = np.array(rows(forecasts.drop("account_id"))).T
    model_error = (abs(forecast - actual) / lookback).mean()
    assert forecast.min() >= 0
    assert model_error <= 0.9 * (abs(lookback * 2 / 3 - actual) / lookback).mean()


def test_spend_forecast_has_no_leakage_from_forecast_period(spark, sample):
    insights = materialize(Workspace(spark, sample).golden(SOCIAL_INSIGHTS))
    with_period, without_period = (
        spend_forecast.forecast_period(input_df, MONDAY, 3).drop("actual_spend")
        for input_df in (insights, insights.filter(f"date < '{MONDAY}'"))
    )
    assert_same_frames(with_period, without_period)


def test_forecast_extrapolates_active_ads_without_training_periods(spark):
    insights = spark.sql(
        """SELECT 'a' account_id, ad_id, DATE'2025-03-17' - ago date, 10d spend
        FROM VALUES ('running', 1), ('running', 2), ('stopped', 3) t(ad_id, ago)"""
    )
    assert rows(spend_forecast.forecast_period(insights, MONDAY, 3)) == [
        ("a", 30.0, 0.0, 20.0)
    ]
