"""Predict order return risk with logistic regression on the features available at dispatch."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, is_in
from tallyhouse.functions.times import start_of_day
from tallyhouse.operators.frames import aggregate, create_literal_df, extend, project
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.loads.orders import (
    DELIVERED_STATUSES,
    ORDER_KEY,
    ORDERS,
    RETURN_STATUSES,
)
from tallyhouse.plans.workspace import Workspace
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sinks.folders import Folder

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = ["shop_id", "partner_name", "province_id"]
NUM_HASHED_FEATURES = 2**14
PRIOR_VARIANCE = 0.15
"""Variance of the zero-mean prior on the weights. Shrinks rare provinces toward the average."""
_MARKET_KEY = ["shop_id", "order_currency"]


def label_shipped_orders(orders: DataFrame) -> DataFrame:
    """Return dispatch-time features and a `label`: 1 if returned, 0 if delivered, else null."""
    return project(
        orders.filter("inserted_at IS NOT NULL AND sent_time IS NOT NULL"),
        *("order_id", "inserted_at", "order_currency", *CATEGORICAL_COLUMNS),
        log_price="if(total_price < double('inf'), ln(total_price), NULL)",
        is_prepaid="if(transfer_money > 0, 1d, 0d)",
        label=f"""CASE WHEN {is_in("status", RETURN_STATUSES)} THEN 1
                       WHEN {is_in("status", DELIVERED_STATUSES)} THEN 0 END""",
    )


@dataclass(frozen=True)
class ReturnRiskModel:
    usual_prices: DataFrame
    """Mean log price per market, used to normalize prices across currencies."""
    regression: LogisticRegressionModel

    @classmethod
    def train(cls, labelled_df: DataFrame) -> ReturnRiskModel:
        avg_prices_df = materialize(
            aggregate(labelled_df, _MARKET_KEY, usual_log_price="avg(log_price)")
        )
        # Add one dummy row per class so the fit is well defined when the history has only one class.
        dummy_df = create_literal_df(
            labelled_df.sparkSession, [{"label": 0}, {"label": 1}]
        )
        train_df = labelled_df.unionByName(dummy_df, allowMissingColumns=True)
        regression = LogisticRegression(
            regParam=1 / (PRIOR_VARIANCE * train_df.count()),
            standardization=False,
            tol=1e-4,
        )
        return cls(
            avg_prices_df, regression.fit(_with_feature_vector(train_df, avg_prices_df))
        )

    def save(self, path: str) -> None:
        run_concurrently(
            self.usual_prices.sparkSession,
            [
                lambda: self.usual_prices.write.parquet(f"{path}/usual_prices"),
                lambda: self.regression.save(f"{path}/regression"),
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReturnRiskModel:
        avg_prices_df = spark.read.parquet(f"{path}/usual_prices")
        return cls(avg_prices_df, LogisticRegressionModel.load(f"{path}/regression"))

    def score(self, shipped_df: DataFrame) -> DataFrame:
        """Add a `risk` column. Null and unseen feature values are treated as average."""
        scored_df = self.regression.transform(
            _with_feature_vector(shipped_df, self.usual_prices)
        )
        return scored_df.select(
            *shipped_df.columns, vector_to_array("probability")[1].alias("risk")
        )


def _with_feature_vector(shipped_df: DataFrame, avg_prices_df: DataFrame) -> DataFrame:
    normalized_df = extend(
        lookup(shipped_df, avg_prices_df, _MARKET_KEY, nulls_match=True),
        relative_price="log_price - usual_log_price",
    )
    input_cols = [*CATEGORICAL_COLUMNS, "is_prepaid", "relative_price"]
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(normalized_df)


def evaluate_scores(scores: DataFrame) -> dict[str, float | None]:
    """Compute calibration metrics and ROC AUC for scored orders with a known outcome."""
    labelled_df = scores.filter("label IS NOT NULL")
    summary_df = project(
        labelled_df, orders="count(*)", mean_risk="avg(risk)", return_rate="avg(label)"
    )
    metrics = summary_df.first().asDict()
    has_both_classes = metrics["return_rate"] not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        **metrics,
        "area_under_roc": evaluator.evaluate(labelled_df) if has_both_classes else None,
    }


def return_risk_model(
    spark: SparkSession, landing: str, scored_days: int = 15, **options
) -> DataFrame:
    """Train on older orders with a known outcome, save the model, and score recent orders."""
    workspace = Workspace(spark, landing, **options)
    before_cutoff = f"inserted_at < {start_of_day(literal(workspace.settings.days_ago(scored_days)))}"
    shipped_df = materialize(label_shipped_orders(workspace.golden(ORDERS)))
    path = workspace.new_path("models", "return_risk")
    ReturnRiskModel.train(
        shipped_df.filter(f"{before_cutoff} AND label IS NOT NULL")
    ).save(path)

    scored_df = ReturnRiskModel.load(spark, path).score(
        shipped_df.filter(f"NOT {before_cutoff}")
    )
    table = workspace.table("summaries", "return_risk")
    table.overwrite(scored_df.selectExpr(*ORDER_KEY, "label", "risk"))
    table.folder.write_note("_model.json", {"path": path})
    scores = table.read()
    metrics = evaluate_scores(scores)
    Folder(spark, path).write_note("quality.json", metrics)
    log.info("return risk model %s: %s", path, metrics)
    return scores
