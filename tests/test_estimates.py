"""Test sketches against exact counts, and models against held-out data or injected anomalies."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from orderweir.analysis import models, traffic
from orderweir.functions.times import HOUR
from orderweir.plans import feed, writes
from orderweir.plans.sql_views import BULK_VIEWS, FEED_VIEWS
from tests.support import (
    timestamp_at,
    make_bulk,
    make_df,
    make_order,
    records,
    rows,
    run_sql,
)


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def tables(request, sample_root):
    """Return a data directory. The largest sample has enough customers to make sketches inexact."""
    if request.param == "large":
        return f"{sample_root}/sf0.1"
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_distinct_customers_is_within_five_percent(spark, tables):
    sql = f"""WITH {FEED_VIEWS}
        SELECT topic, msg_ts::DATE AS day, count(*), count(DISTINCT customer_id)
        FROM valid GROUP BY CUBE (topic, day) HAVING count(*) > 0"""
    expected = {row[:3]: row[3] for row in query_exact_rows(tables, sql)}
    actual = {
        row[:3]: row[3] for row in rows(feed.approx_distinct_customers(spark, tables))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_payload_size_quantiles_are_within_rank_tolerance(spark, tables):
    sql = """SELECT topic, list_sort(list(octet_length(msg_value)))
        FROM (SELECT DISTINCT * FROM order_messages) WHERE msg_value IS NOT NULL GROUP BY topic"""
    sizes_by_topic = dict(query_exact_rows(tables, sql))
    actual = rows(feed.approx_payload_sizes(spark, tables))
    assert len(actual) == 4 * len(sizes_by_topic)
    for topic, per_mille, count, max_size, size in actual:
        sizes = sizes_by_topic[topic]
        tolerance = count / 2000 + 1
        assert (count, max_size) == (len(sizes), sizes[-1]) and size in sizes
        min_rank = bisect_left(sizes, size) + 1
        max_rank = bisect_right(sizes, size)
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance


def test_hot_customers_include_all_frequent_and_no_infrequent_customers(spark, tables):
    sql = f"WITH {FEED_VIEWS} SELECT customer_id, count(*) FROM valid GROUP BY ALL"
    counts = dict(query_exact_rows(tables, sql))
    order_count = sum(counts.values())
    actual = rows(feed.approx_hot_customers(spark, tables))
    assert {c for c, count in counts.items() if count >= order_count / 500} <= {
        row[0] for row in actual
    }
    for customer, estimate, total in actual:
        assert total == order_count and counts[customer] >= order_count / 1000
        assert abs(estimate - counts[customer]) <= order_count / 1000


def log_loss(predictions):
    return -sum(math.log(p if failed else 1 - p) for failed, p in predictions) / len(
        predictions
    )


def test_bulk_failure_model_beats_host_baseline_on_held_out_data(spark, sample_root):
    data_dir = f"{sample_root}/sf0.1"
    cutoff = f"TIMESTAMP '{writes.TRAIN_BEFORE.date()}'"
    sql = f"""WITH {BULK_VIEWS}
        SELECT bulk_id, failed,
            (count(*) FILTER (sent_ts < {cutoff} AND failed) OVER (PARTITION BY host) + 1)
            / (count(*) FILTER (sent_ts < {cutoff}) OVER (PARTITION BY host) + 2)
        FROM bulks QUALIFY sent_ts >= {cutoff} ORDER BY bulk_id"""
    baseline = query_exact_rows(data_dir, sql)
    actual = rows(writes.bulk_failure_model(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in baseline]
    assert log_loss([row[1:] for row in actual]) < log_loss(
        [row[1:] for row in baseline]
    )


def predict_risks(spark, train_rows, test_rows):
    log_df = make_df(
        spark,
        [*train_rows, *[{**row, "sent_ts": timestamp_at(10)} for row in test_rows]],
        "bulk_responses",
    )
    return [
        row[1]
        for row in rows(
            models.predict_bulk_failure_risks(log_df, timestamp_at(10)),
            "bulk_id",
            "risk",
        )
    ]


@pytest.mark.parametrize("failures", [0, 1, 2, 3])
def test_risks_are_valid_probabilities_without_label_leakage(spark, failures):
    train_rows = [
        make_bulk(n, rejected=[1]) if n < failures else make_bulk(n, [1])
        for n in range(3)
    ]
    extreme_features = {"attempt": 9, "action_count": -1, "request_bytes": 2**62}
    test_rows = [
        make_bulk(10, [1]),
        make_bulk(11, rejected=[1]),
        make_bulk(12, host=None),
        make_bulk(13, **extreme_features),
    ]
    risks = predict_risks(spark, train_rows, test_rows)
    assert len(risks) == 4 and risks[0] == risks[1]
    assert all(0 < risk < 1 for risk in risks)


def test_risk_defaults_to_half_without_training_data(spark):
    assert predict_risks(spark, [], [make_bulk(0, [1]), make_bulk(1, host=None)]) == [
        0.5,
        0.5,
    ]


def test_flags_injected_traffic_anomalies_but_not_seasonality(spark):
    rng, num_hours = random.Random(3), 3 * 7 * 24
    outage = {200, 201, 202}
    spike = {330}
    trailing_outage = set(range(num_hours - 3, num_hours))
    messages = [make_order(0, 1, "stray", seconds=-(10**9))]
    for hour in range(num_hours):
        baseline = (40 if hour % 24 >= 8 else 6) * (
            0.5 if timestamp_at(3600 * hour).weekday() >= 5 else 1
        )
        for topic, quiet_hours in {"orders": outage, "dying": trailing_outage}.items():
            # Bound the noise so that the injected anomalies are the only ones.
            count = int(baseline + rng.uniform(-1.5, 1.5) * math.sqrt(baseline)) * (
                hour not in quiet_hours
            )
            count += 150 * (topic == "orders" and hour in spike)
            messages += [
                make_order(len(messages) + n, 1, "A", topic=topic, seconds=3600 * hour)
                for n in range(count)
            ]

    verdicts = defaultdict(set)
    for row in records(traffic.traffic_anomalies(make_df(spark, messages))):
        hour = (row["hour_start"] - timestamp_at(0)).total_seconds() // 3600
        verdicts[row["topic"], row["verdict"]].add(hour)
    outlier_hour = -(10**9) // 3600
    assert verdicts["orders", "quiet"] - {outlier_hour} == outage | {outlier_hour + 1}
    assert verdicts["orders", "busy"] == spike
    assert (
        verdicts["dying", "quiet"] == trailing_outage and not verdicts["dying", "busy"]
    )


def find_anomalous_hours(spark, hourly_counts):
    """Return (start hour, duration in hours, verdict) for each anomaly in hourly order counts."""
    seconds = [
        3600 * hour for hour, count in enumerate(hourly_counts) for _ in range(count)
    ]
    messages = make_df(
        spark, [make_order(n, 1, "A", seconds=time) for n, time in enumerate(seconds)]
    )
    intervals = rows(
        traffic.traffic_anomalies(messages), "hour_start", "hour_end", "verdict"
    )
    assert [end for _, end, _ in intervals[:-1]] == [
        start for start, _, _ in intervals[1:]
    ]
    return [
        ((start - timestamp_at(0)) // HOUR, (end - start) // HOUR, verdict)
        for start, end, verdict in intervals
        if verdict != "normal"
    ]


def test_outages_of_any_length_are_flagged_quiet(spark):
    baseline = [40] * 24 * 14
    counts = (
        baseline
        + [0] * 24 * 6
        + baseline
        + [0] * 24 * 8
        + baseline
        + [0] * 24 * 30
        + baseline
    )
    six_day_outage = [(hour, 1, "quiet") for hour in range(24 * 14, 24 * 20)]
    longer_outages = [(24 * 34, 24 * 8, "quiet"), (24 * 56, 24 * 30, "quiet")]
    assert find_anomalous_hours(spark, counts) == six_day_outage + longer_outages


@pytest.mark.parametrize("flood", [[20_000], [2000] * 24], ids=["an hour", "a day"])
def test_traffic_spike_is_flagged_busy_without_affecting_other_hours(spark, flood):
    counts = [40] * 138 + flood + [40] * (24 * 14 - 138 - len(flood))
    assert find_anomalous_hours(spark, counts) == [
        (138 + n, 1, "busy") for n in range(len(flood))
    ]


def test_multi_year_gap_after_outlier_timestamps_collapses_to_one_row(spark):
    outliers = [make_order(n, 1, "A", seconds=-(10**9)) for n in range(24)]
    recent = [make_order(100 + hour, 1, "A", seconds=3600 * hour) for hour in range(48)]
    assert (
        traffic.traffic_anomalies(make_df(spark, outliers + recent)).count()
        == 1 + 1 + 48
    )


def test_traffic_report_accounts_for_every_valid_order(spark, tables):
    [(order_count,)] = query_exact_rows(
        tables, f"WITH {FEED_VIEWS} SELECT count(*) FROM valid"
    )
    actual = records(feed.traffic_anomalies(spark, tables))
    assert sum(row["order_count"] for row in actual) == order_count
    assert all(None not in row.values() for row in actual)
