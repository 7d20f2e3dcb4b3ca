"""Test the generic operators against brute-force results, using random rows with a skewed key and many ties."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when
from pytest import approx

from sunledger import settings
from sunledger.functions import clock
from sunledger.operators.asof import aggregate_as_of, aggregate_between
from sunledger.operators.components import connected_components
from sunledger.operators.lookup import skew_safe_join, salted_join
from sunledger.operators.numbering import with_row_number, with_running_totals
from sunledger.operators.quantiles import exact_quantiles
from sunledger.operators.sequences import (
    BLOCK_COLUMN,
    aggregate_points_by_block,
    find_runs,
    infer_time_blocks,
    with_lead_values,
)
from sunledger.schemas import DOUBLE, LONG, TIMESTAMP, build_schema
from tests.rows import to_datetime, make_df, to_sorted_tuples

POINTS_SCHEMA = build_schema(key=LONG, time=TIMESTAMP, value=LONG)


@pytest.fixture(
    params=[0, 50, 10**6], ids=["minutes", "minutes for the dominant key", "days"]
)
def any_block_length(request, configure):
    configure(settings.DENSE_DAY_ROWS.key, request.param)


def random_points(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    return sorted(
        (
            (
                rng.choice([1, 1, 1, 2, 3]),
                to_datetime("2024-03-09", minutes=10 * rng.randrange(400)),
                rng.randrange(9),
            )
            for _ in range(count)
        )
    )


def random_series(seed: int) -> list[tuple]:
    """Return one point per key and time, with long runs of a repeated value and runs of nulls."""
    values = {
        (key, time): [None, 1, 2][min(value, 2)]
        for key, time, value in random_points(seed, 500)
    }
    return [(*key_time, value) for key_time, value in values.items()] + [
        (4, to_datetime("1969-12-31 23:59:59.5"), 1)
    ]


def tuples_to_df(spark, rows, schema=POINTS_SCHEMA):
    return make_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    ).repartition(5)


def test_infer_time_blocks_uses_minute_blocks_only_for_dense_series(spark, configure):
    configure(settings.DENSE_DAY_ROWS.key, 1000)
    dense_points = [
        (1, to_datetime("2024-03-10", seconds=second), 0) for second in range(3600)
    ]
    df = tuples_to_df(
        spark,
        dense_points
        + [(2, to_datetime("2024-03-10", hours=hour), 0) for hour in range(48)],
    )
    block_sizes_df = df.groupBy("key", infer_time_blocks(df, ["key"], "time")).count()
    assert Counter(to_sorted_tuples(block_sizes_df, "key", "count")) == {
        (1, 60): 60,
        (2, 24): 2,
    }


def test_aggregate_points_by_block_aggregates_all_rows_per_key_and_time(
    spark, any_block_length
):
    noon = to_datetime("2024-03-09 12:00")
    rows = random_points(10, 500) + [
        (1, None, 3),
        (1, None, 4),
        (None, noon, 5),
        (None, noon, 6),
        (5, noon, None),
    ]
    groups = {
        (key, time): [v for k, t, v in rows if (k, t) == (key, time)]
        for key, time, _ in rows
    }
    result_df = aggregate_points_by_block(
        tuples_to_df(spark, rows),
        "key",
        "time",
        value=F.max("value"),
        copies=F.count("*"),
    )
    assert Counter(
        to_sorted_tuples(result_df, "key", "time", "value", "copies")
    ) == Counter(
        (*key_time, max(values), len(values)) for key_time, values in groups.items()
    )


def test_points_use_longest_block_within_row_limit_and_runs_span_blocks(
    spark, configure
):
    configure(settings.DENSE_DAY_ROWS.key, 100)
    start = to_datetime("2024-03-09 22:00")
    steps = {1: 3600, 2: 60, 3: 30}
    times = {
        key: [to_datetime(start, seconds=second) for second in range(0, 6 * 3600, step)]
        for key, step in steps.items()
    }
    df = tuples_to_df(spark, [(key, time, 7) for key in times for time in times[key]])
    points_df = aggregate_points_by_block(df, "key", "time", value=F.max("value"))
    block_sizes_df = points_df.groupBy("key", BLOCK_COLUMN).count()
    assert Counter(to_sorted_tuples(block_sizes_df, "key", "count")) == {
        (1, 2): 1,
        (1, 4): 1,
        (2, 60): 6,
        (3, 2): 360,
    }
    runs_df = find_runs(points_df, "key", "time", col(BLOCK_COLUMN), "value")
    expected = [
        (key, start, key_times[-1], len(key_times)) for key, key_times in times.items()
    ]
    assert (
        to_sorted_tuples(runs_df, "key", "started_at", "ended_at", "time_count")
        == expected
    )


def test_with_lead_values(spark, any_block_length):
    points = random_series(1)
    expected = [
        (*a, *(b[1:] if b[0] == a[0] else (None, None)))
        for a, b in zip(points, [*points[1:], (None,)])
    ]
    df = tuples_to_df(spark, points)
    assert (
        to_sorted_tuples(
            with_lead_values(
                df, "key", "time", infer_time_blocks(df, ["key"], "time"), ["value"]
            )
        )
        == expected
    )


@pytest.mark.parametrize("min_length", [1, 4])
def test_find_runs(spark, any_block_length, min_length):
    points = random_series(2)
    groups = [
        list(group)
        for _, group in groupby(points, key=lambda point: (point[0], point[2]))
    ]
    expected = [
        (
            run[0][0],
            run[0][1],
            run[-1][1],
            next_run[0][1] if next_run[0][0] == run[0][0] else None,
            len(run),
            run[0][2],
        )
        for run, next_run in zip(groups, [*groups[1:], [(None,)]])
        if len(run) >= min_length
    ]
    df = tuples_to_df(spark, points)
    block_col = infer_time_blocks(df, ["key"], "time")
    runs_df = find_runs(
        df, "key", "time", block_col, "value", keep=col("time_count") >= min_length
    )
    assert (
        to_sorted_tuples(
            runs_df, "key", "started_at", "ended_at", "next_at", "time_count", "value"
        )
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_aggregate_as_of(spark, any_block_length, forward):
    facts = random_points(3, 300)
    probes = [*random_points(4, 200), (7, to_datetime("2024-03-10"), 0), (8, None, 0)]

    def expected_total(key, time):
        values = [
            v for k, t, v in facts if k == key and (t >= time if forward else t <= time)
        ]
        return sum(values) if values else None

    result_df = aggregate_as_of(
        tuples_to_df(spark, probes).drop("value"),
        tuples_to_df(spark, facts),
        ["key"],
        "time",
        {"value": F.sum},
        forward,
    )
    assert to_sorted_tuples(result_df) == [
        (key, time, expected_total(key, time)) for key, time, _ in probes
    ]


def test_aggregate_between(spark, any_block_length):
    facts = random_points(5, 300)
    durations = [None, -30, 0, 0, 10, 60, 200, 1440, 9999]
    intervals = {
        (
            key,
            start,
            None if durations[n] is None else to_datetime(start, minutes=durations[n]),
        )
        for key, start, n in random_points(6, 200)
    }

    def expected_aggregates(key, start, end):
        values = [
            v
            for k, t, v in facts
            if k == key and start <= t and (end is None or t <= end)
        ]
        return len(values), sum(values), values[0] if values else None

    result_df = aggregate_between(
        tuples_to_df(
            spark, intervals, build_schema(key=LONG, start=TIMESTAMP, end=TIMESTAMP)
        ),
        tuples_to_df(spark, facts),
        ["key"],
        "time",
        col("start"),
        col("end"),
        sums=["value"],
        first=["value"],
    )
    assert Counter(to_sorted_tuples(result_df)) == Counter(
        (*interval, *expected_aggregates(*interval)) for interval in intervals
    )


def test_exact_quantiles(spark):
    rng = Random(7)
    groups = {
        1: [rng.lognormvariate(0, 5) * rng.choice([-1, 1, 1]) for _ in range(3001)],
        2: [5 + rng.random() * 1e-9 for _ in range(200)],
        3: [0.0] * 70 + [-0.0, 1.0] * 15,
        4: [-2.5],
        None: [1.0, 1e12],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(5, None)]
    probabilities = {"lowest": 0.0, "median": 0.5, "p85": 0.85, "highest": 1.0}
    result_df = exact_quantiles(
        tuples_to_df(spark, rows, build_schema(key=LONG, value=DOUBLE)),
        ["key"],
        "value",
        probabilities,
    )
    assert {row[0]: list(row[1:]) for row in result_df.collect()} == {
        key: approx(
            [len(values), *np.quantile(values, list(probabilities.values()))], rel=1e-12
        )
        for key, values in groups.items()
    }


def test_row_numbers_and_running_totals_continue_across_range_partitions(
    spark, as_if_huge
):
    points = sorted(set(random_points(8, 600)))
    df = tuples_to_df(spark, points)
    order_by = ["key", "time", "value"]
    numbered_df = with_row_number(df, order_by)
    assert numbered_df.rdd.getNumPartitions() == 8
    assert [tuple(row) for row in numbered_df.collect()] == [
        (n, *point) for n, point in enumerate(points, start=1)
    ]

    expected_per_key = [
        (n, *point)
        for _, group in groupby(points, key=lambda p: p[0])
        for n, point in enumerate(group, 1)
    ]
    assert to_sorted_tuples(
        with_row_number(df, order_by[1:], within=["key"])
    ) == sorted(expected_per_key)

    totals_df = with_running_totals(df, order_by, so_far=col("value"))
    assert [row[-1] for row in to_sorted_tuples(totals_df)] == list(
        accumulate(point[2] for point in points)
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = Random(9).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1100)],
        (5, 5),
        (7, 6),
        (6, 7),
    ]
    expected = (
        {node: 100 for node in range(101, 400)}
        | {node: 1000 for node in [*range(1001, 1100), 2000]}
        | {7: 6}
    )
    components_df = connected_components(
        tuples_to_df(spark, edges, build_schema(a=LONG, b=LONG)), "a", "b"
    )
    assert to_sorted_tuples(components_df) == sorted(expected.items())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_distributes_hot_key_when_it_cannot_broadcast(
    spark, as_if_huge, how
):
    fact_df = spark.range(24_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, id, 7) AS k"
    )
    dim_df = spark.range(20_000).select(
        col("id").alias("k"), col("id").cast("string").alias("label")
    )
    joined_rows = (
        skew_safe_join(fact_df, dim_df, "k", how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter((row.k, row.label) for row in joined_rows) == Counter(
        to_sorted_tuples(fact_df.join(dim_df, "k", how))
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 6


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    dst_transition_times = (
        to_datetime("2024-03-10 01:30"),
        to_datetime("2024-03-10 02:44:59.5"),
    )
    times_df = tuples_to_df(
        spark, [dst_transition_times], build_schema(a=TIMESTAMP, b=TIMESTAMP)
    )
    bucket_size = timedelta(minutes=15)
    result_df = times_df.select(
        clock.hours_between("a", "b"),
        clock.add_hours("a", lit(1)),
        clock.time_bucket_start(clock.time_bucket_index("b", bucket_size), bucket_size),
    )
    assert to_sorted_tuples(result_df) == [
        (
            4499.5 / 3600,
            to_datetime("2024-03-10 02:30"),
            to_datetime("2024-03-10 02:30"),
        )
    ]


@pytest.fixture
def lopsided(spark, as_if_huge):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5000).otherwise(0)
    )


def assert_balanced_partitions(df, column):
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("load"), F.max(column)
    )
    partition_sizes = [row.load for row in partition_stats_df.collect()]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * np.mean(
        partition_sizes
    )


def test_with_row_number_keeps_partitions_balanced_for_skewed_group(lopsided):
    numbered_df = with_row_number(lopsided, ["id"], within=["key"])
    assert_balanced_partitions(numbered_df, "row_no")
    hot_key_row_numbers = [
        row_no
        for _, row_no in to_sorted_tuples(numbered_df.where("key = 0"), "id", "row_no")
    ]
    assert hot_key_row_numbers == list(range(1, len(hot_key_row_numbers) + 1))


def test_salted_join_to_aggregate_keeps_partitions_balanced_for_hot_key(lopsided):
    counts_df = lopsided.groupBy("key").count()
    joined_df = salted_join(lopsided, counts_df, "key", spread_by="id")
    assert_balanced_partitions(joined_df, "count")
    assert to_sorted_tuples(joined_df, "id", "count") == to_sorted_tuples(
        lopsided.join(counts_df, "key"), "id", "count"
    )
