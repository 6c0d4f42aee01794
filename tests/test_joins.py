"""Tests for skew-aware and temporal joins against brute-force reference results."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rainlane.operators import joins
from rainlane.operators.resends import find_resends
from rainlane.operators.temporal import join_nearest, join_on_hour, merge_intervals
from tests.support import assert_same_rows, at, explain_plan

LEFT_ROWS = (
    [("hot", 1)] * 40 + [("hot", n) for n in range(80)] + [(None, n) for n in range(30)]
)
LEFT_ROWS += [("cold", 1), ("lonely", 1)]
RIGHT_ROWS = [("hot", n) for n in range(12)] + [
    (None, 0),
    ("cold", 0),
    ("cold", 0),
    ("other", 0),
]


def nested_loop_join(how):
    matches = {
        key: [b for right_key, b in RIGHT_ROWS if right_key == key]
        for key, _ in LEFT_ROWS
    }
    if how in ("semi", "anti"):
        return [
            (key, a) for key, a in LEFT_ROWS if bool(matches[key]) == (how == "semi")
        ]
    unmatched = [None] if how == "left" else []
    return [(key, a, b) for key, a in LEFT_ROWS for b in matches[key] or unmatched]


@pytest.fixture
def sides(frame):
    return frame("k string, a int", LEFT_ROWS), frame("k string, b int", RIGHT_ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_nested_loop_join(sides, how):
    assert_same_rows(
        joins.salted_join(*sides, ["k"], how, rows_per_task=10), nested_loop_join(how)
    )


def test_only_hot_keys_are_salted_and_replicated(sides):
    hot_keys = joins.find_hot_keys(sides[0], None, ["k"], rows_per_task=20)
    left, right = joins.salt_hot_keys(*sides, ["k"], hot_keys)
    bucket_sizes = Counter((row.k, row[joins.SALT]) for row in left.collect())
    assert bucket_sizes.total() == len(LEFT_ROWS)
    assert max(bucket_sizes.values()) < 60
    right_counts = Counter(row.k for row in right.collect())
    assert (right_counts["hot"], right_counts["cold"]) == (12 * 6, 2)


def test_salting_distributes_duplicate_rows(spark, frame):
    duplicates_df = spark.range(0, 1600, numPartitions=16).selectExpr("'hot' AS k")
    hot_keys = joins.find_hot_keys(duplicates_df, None, ["k"], rows_per_task=100)
    left, _ = joins.salt_hot_keys(
        duplicates_df, frame("k string", ["hot"]), ["k"], hot_keys
    )
    assert (
        max(row["count"] for row in left.groupBy(joins.SALT).count().collect()) <= 400
    )


def test_salting_handles_thousands_of_hot_keys(spark):
    df = spark.range(3_000 * 60).selectExpr("id % 3000 AS k", "id")
    hot_keys = joins.find_hot_keys(df, None, ["k"], rows_per_task=10)
    left, _ = joins.salt_hot_keys(df, df.limit(0), ["k"], hot_keys)
    salts_per_key = left.groupBy("k").agg(F.count_distinct(joins.SALT).alias("n"))
    assert hot_keys.n_keys == 3_000
    assert salts_per_key.agg(F.min("n")).first()[0] >= 4


def test_exploding_join_output_is_balanced_across_partitions(spark):
    df = spark.range(1000, numPartitions=1).selectExpr("string(NULL) AS k", "id")
    joined = joins.salted_join(df, df.withColumnRenamed("id", "other"), ["k"])
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1_000_000
    assert max(sizes) < 300_000


@pytest.mark.parametrize(
    ("limit", "salted"), [(joins.BROADCAST_BYTES, False), (10, True)]
)
def test_lookup_join_broadcasts_only_below_size_limit(
    sides, monkeypatch, limit, salted
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    joined = joins.lookup_join(*sides, ["k"], "left")
    assert ("strategy=broadcast" not in explain_plan(joined, "extended")) == salted
    assert_same_rows(joined, nested_loop_join("left"))


def test_join_on_hour_rounds_half_to_even(frame):
    schema = "t timestamp_ntz, city string, v int"
    left = frame(
        schema, [(at("2024-01-01 07:30"), None, 1), (at("2024-01-01 18:30"), "A", 2)]
    )
    times = {hour: at(f"2024-01-01 {hour:02}:10") for hour in (7, 8, 18, 19)}
    right = frame(
        schema, [(times[hour], city, hour) for hour in times for city in (None, "A")]
    )
    joined = join_on_hour(left, right, "t", ["city"])
    assert_same_rows(joined.select("v_left", "v_right"), [(1, 8), (2, 18)])


@pytest.mark.parametrize("rows_per_task", [20, 10_000])
def test_join_nearest_matches_brute_force(frame, rows_per_task):
    rng = random.Random(3)
    midnight = at("2024-03-10 00:00")

    def make_reading(row_id):
        city = rng.choice("AAB") if row_id % 9 else None
        return city, midnight + timedelta(minutes=10 * rng.randint(-40, 40))

    left = [make_reading(row_id) for row_id in range(300)]
    right = [(row_id, *make_reading(row_id)) for row_id in range(25)]
    expected = []
    for city, time in left:
        candidates = [(abs(u - time), u, n) for n, c, u in right if city and c == city]
        gap, right_time, row_id = min(candidates, default=(timedelta.max, None, None))
        nearest = (row_id, right_time) if gap <= timedelta(hours=1) else (None, None)
        expected.append((city, time, *nearest))

    inputs = (
        frame("city string, t timestamp_ntz", left),
        frame("n int, city string, u timestamp_ntz", right),
    )
    assert_same_rows(
        join_nearest(*inputs, "t", "u", ["city"], 60, rows_per_task), expected
    )


def test_merges_nested_intervals_and_intervals_within_max_gap(frame):
    def make_interval(start, end, n=1):
        return "k", at(f"2024-01-01 {start}"), at(f"2024-01-01 {end}"), n

    intervals = [
        make_interval("00:00", "09:00"),
        make_interval("03:00", "03:00"),
        make_interval("11:00", "11:00"),
        make_interval("13:00:01", "14:00"),
    ]
    df = frame("k string, a timestamp_ntz, b timestamp_ntz, n bigint", intervals)
    merged = merge_intervals(df, ["k"], "a", "b", 120, n="sum(n)")
    assert_same_rows(
        merged, [make_interval("00:00", "11:00", 3), make_interval("13:00:01", "14:00")]
    )


def test_find_resends_handles_many_measure_columns(frame):
    measures = [f"m{n}" for n in range(40)]
    rows = [
        (1, "k", None, *[1] * 39),
        (2, "k", *[1] * 39, None),
        (3, "k", 2, *[1] * 38, 2),
    ]
    df = frame(
        "id int, k string, " + ", ".join(f"{name} int" for name in measures), rows
    )
    assert_same_rows(find_resends(df, "id", ["k"], measures), [(2, 1, "k", 38)])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_find_resends_matches_brute_force(frame, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng, measures = random.Random(5), list("uvwxyz")
    rows = [
        (n, rng.choice("AAB"), *rng.choices([None, 0.0, 1.0, 2.0], k=6))
        for n in range(300)
    ]
    expected = []
    for row in rows:
        for earlier in rows[: row[0]]:
            matches = [
                a == b for a, b in zip(row[2:], earlier[2:]) if None not in (a, b)
            ]
            if row[1] == earlier[1] and len(matches) >= 3 and all(matches):
                expected.append((row[0], earlier[0], row[1], len(matches)))
                break
    df = frame("id int, k string, " + ", ".join(f"{m} double" for m in measures), rows)
    assert 0 < len(expected) < len(rows)
    assert_same_rows(find_resends(df, "id", ["k"], measures), expected)
