"""Detect anomalies in hourly order volume per topic."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    median,
    percentile,
    pmod,
    sequence,
    shiftright,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from orderweir.functions.numbers import floor_div
from orderweir.functions.times import HOUR, time_bucket, time_bucket_start
from orderweir.operators.orders import get_valid_orders
from orderweir.operators.positions import count_messages
from orderweir.storage import materialize

HOURS_PER_WEEK = 7 * 24
# Quantile of each day's deviations used to estimate the spread, separately for each tail.
SPREAD_QUANTILE = 0.9


def traffic_anomalies(messages: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compare valid order counts per topic and UTC hour with a weekly seasonal baseline.

    The output covers the period from a topic's first order to the last order in any topic. Each
    row spans one hour, but a gap longer than a week is one row from `hour_start` to `hour_end`.

    `expected_orders` is the topic's median for that hour of day, multiplied by a day-of-week
    factor. `score` is a robust z-score, computed on a square-root scale so that low- and
    high-volume hours are comparable. If its magnitude exceeds `threshold`, `verdict` is "quiet" or
    "busy". All fitted parameters are medians across days, so a single day's volume cannot skew
    them. Window functions run on hourly aggregates.
    """
    order_count = col("order_count")
    baseline = col("usual")
    deviation = col("deviation")
    day_level = percentile(
        _training_value(try_divide(order_count, baseline)), 0.5, ceil(baseline)
    )
    hourly_expected = col("hourly")
    gap_expected = col("hours") * avg(_training_value(hourly_expected)).over(
        _topic_window()
    )
    upper_stddev, lower_stddev = (
        _estimate_stddev(name) for name in ("day_high", "day_low")
    )
    score = col("score")
    verdict = when(score > threshold, "busy").when(score < -threshold, "quiet")
    return (
        _activity_intervals(messages)
        .withColumn(
            "usual",
            zeroifnull(
                median(_training_value(order_count)).over(_topic_window("time_of_day"))
            ),
        )
        .withColumn("day_level", _daily_aggregate(day_level))
        .withColumn(
            "levels",
            array_sort(collect_list("day_level").over(_topic_window("weekday"))),
        )
        .withColumn("hourly", baseline * _weekday_factor(col("levels")))
        .withColumn(
            "expected_orders",
            when(col("hours") == 1, hourly_expected).otherwise(gap_expected),
        )
        .withColumn(
            "deviation",
            _anscombe_transform(order_count)
            - _anscombe_transform(col("expected_orders")),
        )
        .withColumn(
            "day_high",
            _daily_aggregate(percentile(_training_value(deviation), SPREAD_QUANTILE)),
        )
        .withColumn(
            "day_low",
            _daily_aggregate(percentile(_training_value(-deviation), SPREAD_QUANTILE)),
        )
        .withColumn(
            "score",
            deviation / when(deviation > 0, upper_stddev).otherwise(lower_stddev),
        )
        .select(
            "topic",
            time_bucket_start(col("hour"), HOUR).alias("hour_start"),
            time_bucket_start(col("hour") + col("hours"), HOUR).alias("hour_end"),
            "order_count",
            "expected_orders",
            "score",
            verdict.otherwise("normal").alias("verdict"),
        )
    )


def _topic_window(*columns: str) -> WindowSpec:
    return Window.partitionBy("topic", *columns)


def _training_value(value: Column) -> Column:
    return when(col("teaches"), value)


def _daily_aggregate(aggregate: Column) -> Column:
    """Return a daily aggregate on each day's first row only, so all days have equal weight."""
    return when(
        col("hour") == F.min("hour").over(_topic_window("day")),
        aggregate.over(_topic_window("day")),
    )


def _weekday_factor(levels: Column) -> Column:
    """Return the median of the sorted levels, or 1 if there are too few to infer seasonality.

    For an even count, use the value closest to 1 between the two middle levels.
    """
    count = size(levels)
    low = get(levels, shiftright(count - 1, 1))
    high = get(levels, shiftright(count, 1))
    return when(count > 1, greatest(low, least(high, lit(1.0)))).otherwise(1.0)


def _estimate_stddev(daily_quantile_col: str) -> Column:
    median_quantile = median(daily_quantile_col).over(_topic_window())
    return greatest(median_quantile / NormalDist().inv_cdf(SPREAD_QUANTILE), lit(1.0))


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, which gives Poisson counts approximately unit variance."""
    return 2 * sqrt(count + 3 / 8)


def _activity_intervals(messages: DataFrame) -> DataFrame:
    """Return hourly valid order counts per topic, zero-filling the gaps after active hours.

    The `teaches` column flags the rows used to fit the baseline. Idle nights and weekends are
    included because they are part of the weekly seasonality. Gaps longer than a week and
    open-ended gaps are excluded.
    """
    orders = get_valid_orders(messages, "msg_ts").withColumn(
        "hour", time_bucket(col("msg_ts"), HOUR)
    )
    hourly_counts = materialize(
        count_messages(orders, ["topic", "hour"], {"order_count": None}), "hours"
    )
    hour = col("hour")
    step = col("step")
    gap_hours = col("silence")
    feed_end = hourly_counts.select(F.max(hour) + 1).scalar()
    is_long_gap = gap_hours > HOURS_PER_WEEK
    return (
        hourly_counts.withColumn(
            "resumes", lead(hour).over(_topic_window().orderBy(hour))
        )
        .withColumn("silence", coalesce("resumes", feed_end) - hour - 1)
        .withColumn(
            "step", explode(sequence(lit(0), when(is_long_gap, 1).otherwise(gap_hours)))
        )
        .select(
            "topic",
            (hour + step).alias("hour"),
            when((step > 0) & is_long_gap, gap_hours).otherwise(1).alias("hours"),
            when(step == 0, col("order_count")).otherwise(0).alias("order_count"),
            ((step == 0) | (~is_long_gap & col("resumes").isNotNull())).alias(
                "teaches"
            ),
        )
        .withColumns({"day": floor_div(hour, 24), "time_of_day": pmod(hour, lit(24))})
        .withColumn("weekday", pmod("day", lit(7)))
    )
