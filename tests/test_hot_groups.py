"""Tests that skew-aware operators return the same results as their naive equivalents."""

import math
import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from gaugeway.operators.components import connected_components
from gaugeway.operators.ordered import (
    with_adjacent_rows,
    with_running_aggregates,
    group_consecutive_runs,
)
from gaugeway.operators.quantiles import exact_median, exact_percentiles
from gaugeway.operators.quota import assign_slots
from gaugeway.operators.skew import range_block_id, lookup_join, rare_join, split_join
from gaugeway.plans.folder import DataFolder
from gaugeway.reports.latency import clock_offsets
from gaugeway.series.baselines import clipped_baselines, summarize_tails
from gaugeway.series.faults import detect_spikes
from tests.support.tables import (
    assert_same_rows,
    group_rows,
    rows,
    collect_sorted_tuples,
)

ORDER = ["time", "id"]


def blocked_window_args(df):
    return df, ["key"], ORDER, range_block_id(df, ORDER)


def naive_window():
    return Window.partitionBy("key").orderBy(ORDER)


@pytest.fixture(scope="module")
def events(spark):
    """Build events with half the rows on one key, tied times, and some null labels and amounts."""
    return spark.range(6000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 101) AS key",
        "timestamp_seconds(pmod(hash(id), 900) * 60 - 9000) AS time",
        "if(id % 97 = 0, NULL, unix_seconds(time) div 2000 % 2) AS label",
        "if(id % 7 = 0, NULL, hash(id, 1) % 500) AS amount",
    )


@pytest.fixture
def uncoalesced(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_naive_window(events, inclusive):
    window = naive_window().rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    running_sum = F.sum("amount").over(window)
    running_max = F.max("amount").over(window)
    expected_df = events.select(
        "id", coalesce(running_sum, lit(0)).alias("total"), running_max.alias("peak")
    )
    aggregates = {"sums": {"total": col("amount")}, "maxima": {"peak": col("amount")}}
    actual_df = with_running_aggregates(
        *blocked_window_args(events), **aggregates, inclusive=inclusive
    )
    assert collect_sorted_tuples(
        actual_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_adjacent_rows_match_lag_and_lead(events):
    actual_df = with_adjacent_rows(*blocked_window_args(events), ["id"])
    window = naive_window()
    expected_cols = {"before": lag("id").over(window), "after": lead("id").over(window)}
    assert collect_sorted_tuples(
        actual_df.selectExpr("id", "previous.id AS before", "next.id AS after")
    ) == collect_sorted_tuples(
        events.withColumns(expected_cols), "id", "before", "after"
    )


def test_consecutive_runs_match_itertools_groupby(events):
    expected = []
    for key, key_rows in groupby(
        collect_sorted_tuples(events, "key", *ORDER, "label"), lambda row: row[0]
    ):
        runs = [
            (label, [row[2] for row in run])
            for label, run in groupby(key_rows, lambda r: r[3])
        ]
        for label, ids in runs:
            expected.append((ids[0], ids[-1], key, label, len(ids), ids is runs[-1][1]))
    actual_df = group_consecutive_runs(
        *blocked_window_args(events), "label"
    ).selectExpr(
        "first.id AS first", "last.id AS last", "key", "label", "size", "is_latest"
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected)


def test_slots_match_row_number_up_to_capacity(events):
    rank = row_number().over(naive_window())
    capacity = col("key") % 40 + 5
    expected_df = events.withColumn("slot", when(rank <= capacity, rank))
    assert collect_sorted_tuples(
        assign_slots(events, ["key"], ORDER, capacity)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: assign_slots(df, ["key"], ORDER, lit(10)),
        lambda df: with_running_aggregates(
            *blocked_window_args(df), sums={"total": col("amount")}
        ),
        lambda df: with_adjacent_rows(*blocked_window_args(df), ["id"]),
    ],
)
def test_hot_key_with_single_timestamp_is_spread_across_partitions(
    events, uncoalesced, operator
):
    hot_key_df = events.filter("key < 1").withColumn("time", timestamp_seconds("key"))
    result_df = operator(hot_key_df.repartition("key")).checkpoint()
    partition_sizes = collect_sorted_tuples(
        result_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < result_df.count() / 3


def test_split_join_between_aggregations_uses_aqe_skew_join(events, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 2000)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 2000)
    skewed_df = events.withColumn("key", expr("if(id % 10 = 1, key, 0)"))
    joined_df = split_join(
        skewed_df, skewed_df.groupBy("key").agg(avg("id").alias("mean")), ["key"]
    )
    result_df = joined_df.groupBy("key").agg(expr("count_if(id > mean)"))
    result_df.collect()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("join", [lookup_join, rare_join])
@pytest.mark.parametrize(("limit", "is_broadcast"), [(100_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    events, configure, monkeypatch, capsys, join, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("gaugeway.operators.skew.MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr("gaugeway.operators.skew.MAX_EXCEPTIONS", limit)
    key_counts_df = events.groupBy("key").count()
    joined_df = join(events, key_counts_df, ["key"], "inner")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        events.join(key_counts_df, "key")
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(events, accuracy):
    # The sketch stores doubles, so longs this large round to only a few distinct values.
    lags_df = events.selectExpr(
        "key", "amount + key % 2 * 4000000000000000000 AS lag", "amount"
    )
    percents = {"p1": 1, "p50": 50, "p95": 95, "p99": 99, "p100": 100}
    expected_percentiles, expected_medians = [], []
    for (key,), key_rows in sorted(group_rows(rows(lags_df.dropna()), "key").items()):
        sorted_lags = sorted(row["lag"] for row in key_rows)
        ranks = [
            math.ceil(percent * len(key_rows) / 100) for percent in percents.values()
        ]
        expected_percentiles.append((key, *(sorted_lags[rank - 1] for rank in ranks)))
        expected_medians.append(
            (key, statistics.median(row["amount"] for row in key_rows))
        )
    assert (
        collect_sorted_tuples(
            exact_percentiles(lags_df, ["key"], "lag", percents, accuracy)
        )
        == expected_percentiles
    )
    assert (
        collect_sorted_tuples(exact_median(lags_df, ["key"], "amount", accuracy))
        == expected_medians
    )


def test_connected_components_of_chain_and_star_graphs(spark, uncoalesced):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    actual = dict(
        collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    )
    star_component = dict.fromkeys([*range(1001, 1500), 2000], 1000)
    assert actual == dict.fromkeys(range(1, 300), 0) | star_component


@pytest.mark.parametrize(
    ("analysis", "finely_split"),
    [
        (clipped_baselines, {"tail": 1}),
        (detect_spikes, {"block_rows": 3}),
    ],
)
def test_sensor_analyses_are_independent_of_split_size(
    spark, awkward_dir, analysis, finely_split
):
    readings_df = DataFolder(spark, awkward_dir).table("sensor_readings")
    assert_same_rows(
        rows(analysis(readings_df, **finely_split)), rows(analysis(readings_df))
    )


@pytest.fixture
def hot_sensor(spark):
    """Build readings for a single sensor with only two distinct timestamps."""
    return spark.range(20_000).selectExpr(
        "id AS reading_id",
        "'hot' AS sensor",
        "timestamp_micros(id % 2) AS taken_at",
        "id % 2 * 1000 + id / 20000 AS value",
    )


def test_hot_sensor_tail_summary_has_bounded_size(hot_sensor):
    summary_df = summarize_tails(hot_sensor, tail=16).selectExpr(
        "size(cells)", "readings"
    )
    assert tuple(summary_df.first()) == (2 * 16 + 1, 20_000)


def test_spike_detection_spreads_hot_sensor_across_partitions(
    hot_sensor, uncoalesced, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    spikes_df = detect_spikes(hot_sensor, block_rows=100).checkpoint()
    assert collect_sorted_tuples(spikes_df.groupBy("history").count()) == [
        (10_000, 10_000)
    ]
    assert (
        max(
            collect_sorted_tuples(
                spikes_df.groupBy(spark_partition_id()).count(), "count"
            )
        )[0]
        < 10_000 / 3
    )


def test_clock_offsets_large_group_path_matches_default(spark, awkward_dir):
    requests_df = DataFolder(spark, awkward_dir).requests()
    actual_df = clock_offsets(requests_df, passes=2, small_group=0)
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        clock_offsets(requests_df, passes=2)
    )
