"""Lightweight models for tuning the job: batch duration and bulk request failure risk."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from orderweir.analysis.runs import TRIGGER_MS
from orderweir.analysis.writes import distinct_bulks
from orderweir.functions.numbers import sum_or_zero
from orderweir.functions.times import timestamp_literal
from orderweir.operators.joins import broadcast_if_small
from orderweir.operators.reports import get_batch_metrics
from orderweir.operators.responses import with_outcome
from orderweir.storage import materialize

BULK_INPUT_COLUMNS = ("host", "attempt", "action_count", "request_bytes")

# Smoothing prior: each host starts with this many pseudo-requests at the overall failure rate.
HOST_PRIOR_BULKS = 10
MIN_RISK = 1e-6


def batch_duration_model(reports: DataFrame, trigger_ms: int = TRIGGER_MS) -> DataFrame:
    """Regress batch duration on input rows per consumer, and estimate row capacity per trigger.

    The least-squares results are null for consumers with fewer than three distinct batch sizes.
    """
    input_rows = col("input_rows")
    duration_ms = col("trigger_ms")
    fits = (
        get_batch_metrics(reports)
        .filter((input_rows > 0) & duration_ms.isNotNull())
        .groupBy("query_name")
        .agg(
            count("*").alias("batches"),
            count_distinct(input_rows).alias("sizes"),
            regr_intercept(duration_ms, input_rows).alias("overhead_ms"),
            regr_slope(duration_ms, input_rows).alias("ms_per_row"),
            var_pop(duration_ms).alias("variance"),
            covar_pop(duration_ms, input_rows).alias("covariance"),
        )
    )
    overhead = col("overhead_ms")
    slope = col("ms_per_row")
    residual_variance = col("variance") - slope * col("covariance")
    estimates = {
        "overhead_ms": overhead,
        "ms_per_row": slope,
        "rmse_ms": sqrt(greatest(residual_variance, lit(0.0))),
        "rows_per_trigger": when(slope > 0, (trigger_ms - overhead) / slope),
    }
    return fits.select(
        "query_name",
        "batches",
        *[
            when(col("sizes") >= 3, value).alias(name)
            for name, value in estimates.items()
        ],
    )


def _bulk_features() -> dict[str, Column]:
    """Build the feature columns. Sizes are log-scaled and rounded to keep cardinality low."""

    def log_scale(name: str) -> Column:
        return F.round(log1p(greatest(col(name), lit(0))), 1)

    return {
        "is_retry": (col("attempt") > 0).cast("double"),
        "log_actions": log_scale("action_count"),
        "log_bytes": log_scale("request_bytes"),
    }


@dataclass(frozen=True)
class BulkRiskModel:
    """Smoothed per-host failure rates, adjusted by a logistic regression on attempt and size."""

    overall_rate: float
    host_rates: DataFrame
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, bulks: DataFrame) -> BulkRiskModel:
        """Fit on one row per bulk request, with `BULK_INPUT_COLUMNS` and a `failed` label."""
        features = _bulk_features()
        grouped = bulks.withColumns(features).groupBy("host", *features)
        counts = grouped.agg(
            count("*").alias("bulks"), count_if("failed").alias("failures")
        )
        group_stats = materialize(counts, "cases")
        total, failures = group_stats.agg(
            sum_or_zero("bulks"), sum_or_zero("failures")
        ).first()
        overall_rate = (failures + 1) / (total + 2)
        smoothed_rate = (F.sum("failures") + HOST_PRIOR_BULKS * overall_rate) / (
            F.sum("bulks") + HOST_PRIOR_BULKS
        )
        host_rates = group_stats.groupBy(col("host").alias("known_host")).agg(
            smoothed_rate.alias("host_rate")
        )
        baseline = cls(overall_rate, broadcast_if_small(host_rates))
        if failures in (0, total):
            return baseline

        training_data = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(
            baseline._with_host_odds(group_stats).withColumn(
                "label", col("failures") / col("bulks")
            )
        )
        glm = GeneralizedLinearRegression(
            family="binomial",
            weightCol="bulks",
            offsetCol="host_odds",
            regParam=0.01,
            tol=1e-3,
        ).fit(training_data)
        return cls(
            overall_rate, baseline.host_rates, glm.intercept, tuple(glm.coefficients)
        )

    def predict(self, bulks: DataFrame) -> DataFrame:
        """Add each bulk request's failure probability as `risk`, strictly between 0 and 1."""
        terms = [
            feature * float(w)
            for w, feature in zip(self.weights, _bulk_features().values())
        ]
        risk = 1 / (1 + exp(-sum(terms, col("host_odds") + self.intercept)))
        clipped_risk = least(greatest(risk, lit(MIN_RISK)), lit(1 - MIN_RISK))
        return self._with_host_odds(bulks).select(
            *bulks.columns, clipped_risk.alias("risk")
        )

    def _with_host_odds(self, df: DataFrame) -> DataFrame:
        rate = coalesce("host_rate", lit(self.overall_rate))
        joined = df.join(
            self.host_rates, col("host").eqNullSafe(col("known_host")), "left"
        )
        return joined.select(*df.columns, F.log(rate / (1 - rate)).alias("host_odds"))


def predict_bulk_failure_risks(log: DataFrame, train_before: datetime) -> DataFrame:
    """Train on bulk requests sent before `train_before`; return risk and outcome for the rest."""

    def label_bulks(df: DataFrame) -> DataFrame:
        failed = col("bulk_failed").alias("failed")
        return distinct_bulks(with_outcome(df), *BULK_INPUT_COLUMNS, failed)

    is_train = col("sent_ts") < timestamp_literal(train_before)
    model = BulkRiskModel.fit(label_bulks(log.filter(is_train)))
    return model.predict(label_bulks(log.filter(~is_train))).select(
        "bulk_id", "failed", "risk"
    )
