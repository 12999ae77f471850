"""Forecast ad account spend for a funding period.

The baseline extrapolates the lookback window's daily average, ignoring day-of-week seasonality and
ads that have stopped. This model learns both effects from earlier periods that started on the same
weekday. Amounts are normalized by the account's lookback spend, so currencies can be mixed.
"""

from __future__ import annotations

import logging
import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.functions.times import FUNDING_PERIOD_DAYS
from tallyhouse.operators.frames import aggregate, extend, project
from tallyhouse.plans.loads.social import SOCIAL_INSIGHTS
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize

log = logging.getLogger(__name__)

Weights = dict[str, float]

TOLERANCE = 1e-4
"""Fitting stops when an iteration reduces the error by less than this fraction."""
MIN_RESIDUAL = 0.01
"""Residual floor that prevents an exactly fitted example from getting infinite weight."""


def build_period_examples(
    insights: DataFrame, start: date, lookback_days: int
) -> DataFrame:
    """Build one row per account and period with lookback spend, for `start` and earlier weeks.

    Features are fractions of `lookback_spend`. `running` is the daily average of ads still active
    on the last day, `last_day` is that day's spend, and `stopped` is the spend of all other ads.
    """
    period_days = FUNDING_PERIOD_DAYS[start.weekday()]
    if lookback_days + period_days > 7:
        raise ValueError(
            "a look-back must not reach into the period of the week before"
        )
    offset = (
        f"pmod(datediff(date, {literal(start)}) + {lookback_days}, 7) - {lookback_days}"
    )
    daily_df = extend(
        insights.filter(f"date < {literal(start)} + {period_days}"), day=offset
    )
    ad_spend_df = aggregate(
        daily_df.filter(f"day < {period_days}"),
        ["account_id", "ad_id", "date - day AS start"],
        before="sum(if(day < 0, spend, 0))",
        days_before="count_if(day < 0)",
        last_day="sum(if(day = -1, spend, 0))",
        during="sum(if(day >= 0, spend, 0))",
    )
    return aggregate(
        ad_spend_df,
        ["account_id", "start"],
        lookback_spend="sum(before)",
        actual_spend="sum(during)",
        running="try_divide(sum(if(last_day > 0, before / days_before, 0)), sum(before))",
        last_day="try_divide(sum(last_day), sum(before))",
        stopped="try_divide(sum(if(last_day > 0, 0, before)), sum(before))",
    ).filter("lookback_spend > 0")


def weighted_sum_sql(weights: Weights) -> str:
    return (
        "("
        + " + ".join(f"{literal(weight)} * {name}" for name, weight in weights.items())
        + ")"
    )


def fit_lad_regression(examples: DataFrame, target: str, prior: Weights) -> Weights:
    """Fit a least absolute deviations regression on the features in `prior`.

    Uses iteratively reweighted least squares, with one small aggregation per iteration. The prior
    acts as one pseudo-observation per feature and is returned when there are no examples.
    """
    features = list(prior)
    weights = prior
    prior_vector = np.array(list(prior.values()))
    prev_error = math.inf
    while True:
        residual = f"abs({target} - {weighted_sum_sql(weights)})"
        sample_weight = f"1 / greatest({residual}, {MIN_RESIDUAL})"
        terms = [
            residual,
            *(
                f"{sample_weight} * {a} * {b}"
                for a in features
                for b in [*features, target]
            ),
        ]
        error, *sums = examples.selectExpr(
            *(f"coalesce(sum({t}), 0)" for t in terms)
        ).first()
        if not error < (1 - TOLERANCE) * prev_error:
            return weights
        prev_error = error
        moments = np.array(sums).reshape(len(features), -1)
        solution = np.linalg.solve(
            moments[:, :-1] + np.eye(len(features)), moments[:, -1] + prior_vector
        )
        # Round so that floating-point summation order across tasks does not affect the result.
        weights = dict(zip(features, solution.round(4).tolist()))


def forecast_period(insights: DataFrame, start: date, lookback_days: int) -> DataFrame:
    """Forecast the period beginning on `start`, using only data from before that date."""
    examples = materialize(build_period_examples(insights, start, lookback_days))
    prior = {
        "running": FUNDING_PERIOD_DAYS[start.weekday()],
        "last_day": 0,
        "stopped": 0,
    }
    is_finite = "lookback_spend + actual_spend < double('inf')"
    train_df = examples.filter(f"start < {literal(start)} AND {is_finite}")
    weights = fit_lad_regression(train_df, "(actual_spend / lookback_spend)", prior)
    return project(
        examples.filter(f"start = {literal(start)}"),
        *("account_id", "lookback_spend", "actual_spend"),
        forecast_spend=f"greatest({weighted_sum_sql(weights)}, 0) * lookback_spend",
    )


def compute_forecast_errors(
    forecasts: DataFrame, baseline_factor: float
) -> dict[str, float | None]:
    """Compute the model and baseline mean absolute errors as fractions of lookback spend."""
    errors = project(
        forecasts,
        model_error="avg(abs(forecast_spend - actual_spend) / lookback_spend)",
        plain_error=f"avg(abs({literal(baseline_factor)} - actual_spend / lookback_spend))",
    )
    return errors.first().asDict()


def get_last_completed_period(today: date) -> date:
    recent_dates = (today - timedelta(days=offset) for offset in range(7))
    return [day for day in recent_dates if day.weekday() in FUNDING_PERIOD_DAYS][1]


def funding_spend_forecast(
    spark: SparkSession, landing: str, period_start: date | None = None, **options
) -> DataFrame:
    """Forecast each ad account's spend in a funding period, by default the last completed one."""
    workspace = Workspace(spark, landing, **options)
    start = period_start or get_last_completed_period(workspace.settings.today)
    if start.weekday() not in FUNDING_PERIOD_DAYS:
        raise ValueError(f"no funding period starts on {start:%A}s")
    lookback_days = workspace.settings.lookback_days
    forecasts = forecast_period(workspace.golden(SOCIAL_INSIGHTS), start, lookback_days)
    errors = compute_forecast_errors(
        forecasts, FUNDING_PERIOD_DAYS[start.weekday()] / lookback_days
    )
    log.info("spend forecast for %s: %s", start, errors)
    table = workspace.table("summaries", "spend_forecast")
    table.overwrite(forecasts)
    table.folder.write_note(
        "_errors.json", {"period_start": start.isoformat(), **errors}
    )
    return table.read()
