"""Test the operators that split skewed groups against plain Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from orderweir.operators import ordered
from orderweir.operators.components import connected_components
from orderweir.operators.joins import broadcast_if_small, with_group_totals
from orderweir.operators.keyed import latest_per_key, rows_since_last_reset
from orderweir.operators.positions import count_messages, deduplicate_messages
from orderweir.operators.quantiles import nearest_rank, build_ranked_histogram
from orderweir.operators.ranges import join_ranges
from tests.support import rows

POSITIONS_SCHEMA = "topic string, partition_id int, msg_offset long"
RANGES_SCHEMA = (
    "topic string, partition_id int, start_offset long, end_offset long, reader int"
)


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def series(chance):
    """Return sorted (position, nullable value) pairs for three keys, including a null key."""
    return {
        key: [
            (position, chance.choice([None, *range(-5, 6)]))
            for position in sorted(positions)
        ]
        for key, size in {"busy": 200, None: 30, "single": 1}.items()
        for positions in [chance.sample(range(-300, 300), size)]
    }


def make_series_df(spark, series):
    values = [(key, *point) for key, points in series.items() for point in points]
    return spark.createDataFrame(
        values, "key string, place long, value long"
    ).repartition(5)


def test_running_aggregates_carry_across_chunks(spark, series):
    aggregates = {
        "so_far": (F.sum, coalesce("value", lit(0))),
        "peak": (F.max, "value"),
    }
    result = ordered.with_running_aggregates(
        make_series_df(spark, series),
        ["key"],
        shiftright("place", 3),
        ["place"],
        **aggregates,
    )
    expected = set()
    for key, points in series.items():
        sums = list(accumulate(value or 0 for _, value in points))
        for i, (position, _) in enumerate(points):
            seen = [value for _, value in points[: i + 1] if value is not None]
            expected.add((key, position, sums[i], sums[-1], max(seen, default=None)))
    actual = rows(result, "key", "place", "so_far", "so_far_overall", "peak")
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("chunked", ["true", "key = 'busy'", "false"])
def test_row_number_lag_and_lead_span_chunks(spark, series, chunked):
    chunk = when(expr(chunked), shiftright("place", 3))
    result = ordered.with_row_number_and_neighbours(
        make_series_df(spark, series),
        ["key"],
        chunk,
        ["place"],
        previous=["place"],
        following=["value"],
    )
    expected = [
        (key, position, i + 1, previous_point[0], next_point[1], i == len(points) - 1)
        for key, points in series.items()
        for i, ((position, _), previous_point, next_point) in enumerate(
            zip(points, [(None, None), *points], [*points[1:], (None, None)])
        )
    ]
    actual_df = result.select(
        "key",
        "place",
        "row_no",
        col("previous.place").alias("place_before"),
        col("following.value").alias("value_after"),
        col("following").isNull(),
    )
    assert Counter(rows(actual_df)) == Counter(expected)


def test_only_keys_exceeding_chunk_size_are_flagged_hot(spark):
    keys = spark.range(30_000).select(greatest(col("id") - 29_997, lit(0)).alias("key"))
    assert rows(ordered.flag_hot_keys(keys, ["key"]).distinct()) == [
        (0, True),
        (1, None),
        (2, None),
    ]


def test_quantiles_are_exact(spark, chance):
    groups = {
        size: [chance.randrange(-9, 9) * 5000 for _ in range(size)]
        for size in (1, 2, 100)
    }
    groups |= {None: [3, 3, 4], 0: []}
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    histogram_df = build_ranked_histogram(
        spark.createDataFrame(values, "key int, value long"), ["key"], "value"
    )
    percentiles = (1, 7, 50, 99, 100)
    actual_df = histogram_df.groupBy("key").agg(
        *[nearest_rank("value", percentile) for percentile in percentiles]
    )
    assert {key: list(quantiles) for key, *quantiles in rows(actual_df)} == {
        key: [
            sorted(v)[math.ceil(len(v) * p / 100) - 1] if v else None
            for p in percentiles
        ]
        for key, v in groups.items()
    }


def test_messages_are_deduplicated_by_partition_and_offset(spark, chance):
    offsets = [*range(-70, 200), -(2**63), 2**63 - 1]
    positions = [
        ("t", chance.randrange(2), chance.choice(offsets)) for _ in range(1500)
    ]
    df = spark.createDataFrame(positions, POSITIONS_SCHEMA)
    conditions = {"all": None, "late": col("msg_offset") > 62, "none": lit(False)}
    counts_df = count_messages(df, ["topic"], conditions, copies=(F.sum, lit(1)))
    late_count = sum(offset > 62 for _, _, offset in set(positions))
    assert rows(counts_df) == [
        ("t", len(set(positions)), late_count, 0, len(positions))
    ]
    assert rows(deduplicate_messages(df)) == sorted(set(positions))


def test_latest_per_key_supports_partial_aggregation(spark, series):
    df = make_series_df(spark, series).withColumn(
        "a.map", create_map(lit("at"), "place")
    )

    def get_latest(input_df):
        return latest_per_key(input_df, ["key"], ["value", "place"])

    partial_df = get_latest(df.filter("place < 0")).union(
        get_latest(df.filter("place >= 0"))
    )
    expected = {
        key: max(points, key=lambda point: (point[1] is not None, point[1], point[0]))[
            0
        ]
        for key, points in series.items()
    }
    assert dict(rows(get_latest(df), "key", "place")) == expected
    assert rows(get_latest(partial_df)) == rows(get_latest(df))


def test_group_totals_join_to_every_row_without_duplicates(spark):
    df = spark.range(1000).withColumn("key", least("id", lit(2)))
    result = with_group_totals(df, ["key"], ["id"], size=count("*"))
    assert rows(result, "id", "size") == [(0, 1), (1, 1)] + [
        (n, 998) for n in range(2, 1000)
    ]


def test_rows_since_last_reset(spark):
    histories = {"never": "xx", "ends": "xR", "twice": "xRxRxx"}
    events = [
        (key, position, kind)
        for key, kinds in histories.items()
        for position, kind in enumerate(kinds)
    ]
    df = spark.createDataFrame(events * 2, "key string, at int, kind string")
    result = rows_since_last_reset(df, ["key"], ["at"], col("kind") == "R")
    actual = rows(result, "key", "at", col("last_reset.at").alias("reset_at"))
    assert actual == [
        ("never", 0, None),
        ("never", 1, None),
        ("twice", 4, 3),
        ("twice", 5, 3),
    ]


def test_only_small_lookups_are_broadcast(spark):
    lookup = spark.range(3)
    assert broadcast_if_small(lookup, max_rows=2) is lookup
    assert (
        "broadcast"
        in broadcast_if_small(lookup, 3)._jdf.queryExecution().logical().toString()
    )


def test_range_join_matches_all_pairs_across_large_offset_gaps(spark, chance):
    offsets = [*range(-10, 300), 10**15, 10**15 + 1, 2**63 - 2]
    points = {("t", chance.randrange(2), offset) for offset in offsets}
    starts = [chance.randrange(-20, 250) for _ in range(12)]
    ranges = [
        ("t", 0, s, s + chance.randrange(-2, 70), n % 5) for n, s in enumerate(starts)
    ]
    ranges += [
        ("t", 0, 290, 10**15 + 1, 5),
        ("t", 1, 128, 2**63 - 1, 6),
        ("t", 1, None, 9, 7),
    ]
    points_df = spark.createDataFrame([*points, *points], POSITIONS_SCHEMA)
    ranges_df = spark.createDataFrame(ranges * 2, RANGES_SCHEMA)
    readers = {
        point: {
            r[4] for r in ranges[:-1] if r[:2] == point[:2] and r[2] <= point[2] < r[3]
        }
        for point in points
    }

    inner_df = join_ranges(points_df, ranges_df, points_df, "inner", by=["reader"])
    assert rows(inner_df) == sorted(
        (*point, reader) for point in points for reader in readers[point]
    )
    left_df = join_ranges(
        points_df, ranges_df, points_df, "left", first=(F.min, "reader")
    )
    assert rows(left_df) == sorted(
        (*point, min(readers[point], default=None)) for point in points
    )
    anti_df = join_ranges(points_df, ranges_df, points_df, "left_anti")
    assert rows(anti_df) == sorted(point for point in points if not readers[point])


@pytest.mark.parametrize("edges_in_memory", [1, 25, 10_000])
def test_connected_components_on_chain_star_and_sparse_graphs(
    spark, chance, edges_in_memory
):
    chain = chance.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(450, 550)],
        (999, 999),
    ]
    edges += [
        (chance.randrange(100, 200), chance.randrange(100, 200)) for _ in range(45)
    ]
    edges = [(src * 700, dst * 700) for src, dst in edges]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(edges, "one int, other int")
    result = connected_components(edges_df, "one", "other", edges_in_memory)
    expected = sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )
    assert rows(result, "node", "component", "size") == expected
