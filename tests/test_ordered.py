"""Tests that sliced windows match standard windows and brute force for any slice boundaries."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from rosterlake.operators import slicing
from rosterlake.operators.ordered import (
    OrderedRows,
    as_of_join,
    with_rank,
    with_prior_sums,
)
from rosterlake.operators.quantiles import summarise_distribution
from tests.support import collect_row_multiset, settings

SCHEMA = "id bigint, key int, time timestamp_ntz, amount int"


def generate_events(seed, count):
    """Generate rows with a hot key and timestamps that include ties and nulls and span the epoch."""
    rng = random.Random(seed)
    times = [
        None,
        *[datetime(1969, 6, 1) + timedelta(days=9 * step) for step in range(60)],
    ]
    return [
        (
            (index - 50) << 18,
            rng.choice([0, 0, 0, 1, 2, None]),
            rng.choice(times) if index % 10 else None,
            rng.choice([None, -2, 1, 5, 100]),
        )
        for index in range(count)
    ]


@pytest.fixture(params=[1000, 20, 2], ids=["no hot key", "one hot key", "all keys hot"])
def rows(request, spark, monkeypatch):
    monkeypatch.setattr(slicing, "THINNING", 3)
    monkeypatch.setattr(slicing, "SAMPLES_PER_SLICE", request.param)
    monkeypatch.setattr(slicing, "SLICES_PER_TASK", 100)
    return spark.createDataFrame(generate_events(1, 400), SCHEMA)


@pytest.mark.parametrize("descending", [False, True])
def test_neighbours_match_lag_and_lead(rows, descending):
    direction = desc_nulls_last if descending else asc_nulls_last
    window = Window.partitionBy("key").orderBy(direction("time"), direction("id"))
    neighbours_df = OrderedRows(
        rows, ["key"], ["time", "id"], descending
    ).with_neighbours("id")
    assert collect_row_multiset(
        neighbours_df.selectExpr("id", "previous.id AS a", "following.id AS b")
    ) == collect_row_multiset(
        rows, "id", lag("id").over(window), lead("id").over(window)
    )


def test_running_and_overall_sums(rows):
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy(asc_nulls_last("time"), "id")
    sums_df = OrderedRows(rows, ["key"], ["time", "id"]).with_running_sums(
        total=col("amount")
    )
    assert collect_row_multiset(
        sums_df, "id", "total", "total_overall"
    ) == collect_row_multiset(
        rows,
        "id",
        F.sum("amount").over(running_window),
        F.sum("amount").over(key_window),
    )


def test_running_count_matches_row_number_for_tied_rows(rows):
    window = Window.partitionBy("key").orderBy(asc_nulls_last("time"))
    counts_df = OrderedRows(rows, ["key"], ["time"]).with_running_sums(number=lit(1))
    assert collect_row_multiset(
        counts_df, "key", "time", "number"
    ) == collect_row_multiset(rows, "key", "time", row_number().over(window))


def test_tied_rows_have_equal_rank(rows):
    scores_df = rows.selectExpr(
        "id", "coalesce(key, 9) AS key", "id % 211 / 2 AS score"
    )
    window = Window.partitionBy("key").orderBy(desc("score"))
    ranked_df = with_rank(scores_df, ["key"], "score", "place")
    assert collect_row_multiset(ranked_df, "id", "place") == collect_row_multiset(
        scores_df, "id", rank().over(window)
    )


def test_as_of_join_returns_latest_state_at_or_before_event_time(spark, rows):
    states = {
        (key, time): id_
        for id_, key, time, _ in generate_events(2, 40)
        if None not in (key, time)
    }
    states_df = spark.createDataFrame(
        [(*key_time, state) for key_time, state in states.items()],
        "key int, time timestamp_ntz, state bigint",
    )
    expected = {}
    for id_, key, time, _ in generate_events(1, 400):
        candidates = [
            key_time
            for key_time in states
            if key_time[0] == key and time and key_time[1] <= time
        ]
        expected[id_, states[max(candidates)] if candidates else None] = 1
    assert (
        collect_row_multiset(
            as_of_join(rows, states_df, "key", "time", ["id"]), "id", "state"
        )
        == expected
    )


def test_prior_sums_exclude_equal_timestamps(spark, rows):
    probes_df = rows.dropna(subset=["key", "time"]).drop("amount")
    history = [row for row in generate_events(3, 200) if None not in row]
    sums_df = with_prior_sums(
        probes_df, spark.createDataFrame(history, SCHEMA), "key", "time", ["id"]
    )
    actual = sums_df.collect()
    assert len(actual) == probes_df.count()
    for probe in actual:
        prior_amounts = [
            amount
            for _, key, time, amount in history
            if key == probe.key and time < probe.time
        ]
        assert probe.amount == sum(prior_amounts)


def test_distribution_matches_numpy(spark):
    values = np.random.default_rng(1).integers(-200, 200, 500)
    frequencies = [
        ("a", int(v), int(n)) for v, n in zip(*np.unique(values, return_counts=True))
    ]
    frequencies_df = spark.createDataFrame(
        [*frequencies, ("a", None, 9), ("one", 4, 1), ("none", None, 3)],
        "key string, value int, frequency bigint",
    )
    summary_df = summarise_distribution(
        frequencies_df, ["key"], {"q10": 0.1, "q75": 0.75}
    )
    stats_df = summary_df.select("key", "value_count", "mean", "std", "q10", "q75")
    actual = {row.key: row[1:] for row in stats_df.collect()}
    expected = (
        500,
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0.1, 0.75]),
    )
    assert actual["a"] == pytest.approx(expected)
    assert actual["one"] == (1, 4, None, 4, 4)
    assert actual["none"] == (0, None, None, None, None)


@pytest.mark.parametrize(
    "hours", ["int(id)", "0", "NULL"], ids=["spread", "at once", "no time"]
)
def test_single_hot_key_is_distributed_across_partitions(spark, hours):
    time_expr = f"TIMESTAMP_NTZ '2022-01-01 00:00:00.000001' + make_dt_interval(0, {hours}) AS time"
    skewed_df = spark.range(100_000).selectExpr("id", "0 AS key", time_expr)
    shuffle_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_settings):
        ordered = OrderedRows(skewed_df, ["key"], ["time", "id"])
        states_df = (
            skewed_df.toDF("state", "key", "time").dropna().dropDuplicates(["time"])
        )
        for result_df in (
            ordered.with_neighbours("id").select("previous.id"),
            ordered.with_running_sums(total=col("id")).select("total"),
            as_of_join(skewed_df, states_df, "key", "time", ["id"]).select("state"),
        ):
            partition_ids = result_df.withColumn(
                "task", spark_partition_id()
            ).toArrow()["task"]
            assert np.bincount(partition_ids).max() < 100_000 / 6


def test_key_with_null_timestamps_is_sliced_by_string_columns(spark, monkeypatch):
    monkeypatch.setattr(slicing, "THINNING", 1)
    kind_expr = "array('add', NULL, 'é', '🦩', '～', 'it\\'s')[id % 6] AS kind"
    df = spark.range(3000).selectExpr(
        "1 AS key", "NULL::timestamp_ntz AS time", kind_expr, "id"
    )
    order_by = ["time", "kind", "id"]
    slice_sizes = collect_row_multiset(
        slicing.HotKeySlicer(df, ["key"], order_by, ["id"]).sliced(df), "_slice"
    )
    assert max(slice_sizes.values()) < 400

    window = Window.partitionBy("key").orderBy(*map(asc_nulls_last, order_by))
    neighbours_df = OrderedRows(df, ["key"], order_by).with_neighbours("id")
    assert collect_row_multiset(
        neighbours_df.selectExpr("id", "previous.id AS a")
    ) == collect_row_multiset(df, "id", lag("id").over(window))


@pytest.mark.parametrize("descending", [False, True])
def test_row_numbers_are_consecutive_across_slices(rows, descending):
    direction = desc_nulls_last if descending else asc_nulls_last
    window = Window.partitionBy("key").orderBy(direction("time"), direction("id"))
    numbered_df = OrderedRows(
        rows, ["key"], ["time", "id"], descending
    ).with_row_number("number")
    assert collect_row_multiset(numbered_df, "id", "number") == collect_row_multiset(
        rows, "id", row_number().over(window)
    )
