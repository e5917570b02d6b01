"""Maintain an SCD Type 2 history of each sensor's route (ingestor and gateway)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, unix_micros

from gaugeway.functions.timestamps import utc_date
from gaugeway.operators.ordered import with_adjacent_rows, group_consecutive_runs
from gaugeway.operators.skew import range_block_id, split_join
from gaugeway.session import materialize
from gaugeway.sources.outputs import with_arrival_date
from gaugeway.sources.versioned import MergedTable

_ORDER_COLUMNS = ["arrived_at", "seq"]
_ROUTE_COLUMNS = ["ingestor_id", "gateway_id"]
_OPEN_END_DATE = "DATE '9999-12-31'"


def merge_route_history(requests: DataFrame, output: str) -> None:
    """Merge requests into the history, with one version per consecutive run of the same route.

    A late-arriving request can split a version, so merged requests are also stored in a ledger and
    the history is recomputed from the batch's earliest new request. As in ``merge_hourly_rollup``,
    ledger entries take effect only once the history version matching their ``merge_no`` is
    committed.
    """
    spark = requests.sparkSession
    history = _history_table(spark, output)
    ledger = _ledger_table(spark, output)
    merge_no = history.version() + 1
    committed_df = ledger.read().filter(f"merge_no < {merge_no}")

    routed_df = requests.filter("sensor != '' AND ingestor_id IS NOT NULL")
    batch_df = (
        with_arrival_date(routed_df)
        .withColumn("merge_no", lit(merge_no))
        .to(ledger.schema)
    )
    min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
    new_df = materialize(
        batch_df.join(
            committed_df.filter(col("seq").between(min_seq, max_seq)), "seq", "anti"
        )
    )
    start_us, start_date = new_df.agg(
        unix_micros(F.min("arrived_at")), F.min("arrival_date")
    ).first()
    if start_us is None:
        return
    ledger.replace_touched(new_df.sortWithinPartitions("arrived_at"))

    cutoff = f"timestamp_micros({start_us})"
    affected_df = (
        history.read().filter(col("closed_on") >= start_date).drop("closed_on")
    )
    is_unchanged = expr(f"(valid_to < {cutoff}) IS TRUE")
    replay_df = committed_df.filter(col("arrival_date") >= start_date).filter(
        f"arrived_at >= {cutoff}"
    )
    carryover_df = _carry_forward_requests(affected_df.filter(~is_unchanged), replay_df)
    versions_df = _build_versions(
        replay_df.unionByName(new_df), carryover_df
    ).unionByName(affected_df.filter(is_unchanged))
    closed_on = coalesce(utc_date("valid_to"), expr(_OPEN_END_DATE))
    partitions = (folder.partition("/")[2] for folder in history.folders())
    history.replace_touched(
        versions_df.withColumn("closed_on", closed_on).hint("rebalance", "closed_on"),
        emptied=[name for name in partitions if name >= f"closed_on={start_date}"],
    )


def read_route_history(spark: SparkSession, output: str) -> DataFrame:
    """Return each version's validity interval and request count; a null ``valid_to`` is current."""
    return _history_table(spark, output).read().drop("closed_on")


def _carry_forward_requests(reopened_df: DataFrame, replay_df: DataFrame) -> DataFrame:
    """Return the first request of each sensor's earliest reopened version, unless it is replayed.

    ``weight`` is the number of non-replayed requests that the row represents.
    """
    counts_df = reopened_df.unionByName(
        replay_df.selectExpr("sensor", "-1L AS requests"), True
    )
    first_expr = "min(struct(valid_from AS arrived_at, first_seq AS seq, ingestor_id, gateway_id))"
    return materialize(
        counts_df.groupBy("sensor")
        .agg(
            expr(f"{first_expr} FILTER (WHERE requests > 0) AS first"),
            expr("sum(requests) AS weight"),
        )
        .filter("weight > 0")
        .select("sensor", "first.*", "weight")
    )


def _build_versions(requests: DataFrame, carryover_df: DataFrame) -> DataFrame:
    routes_df = requests.unionByName(carryover_df, True).withColumn(
        "route", struct(*_ROUTE_COLUMNS)
    )
    block_id = range_block_id(requests, _ORDER_COLUMNS)
    runs_df = group_consecutive_runs(
        routes_df, ["sensor"], _ORDER_COLUMNS, block_id, "route"
    ).select("*", "first.*", "route.*")
    adjacent_df = with_adjacent_rows(
        runs_df, ["sensor"], _ORDER_COLUMNS, block_id, ["arrived_at"]
    )
    weights_df = carryover_df.select("sensor", "seq", "weight")
    return split_join(adjacent_df, weights_df, ["sensor", "seq"], "left").selectExpr(
        "sensor",
        "seq AS first_seq",
        *_ROUTE_COLUMNS,
        "arrived_at AS valid_from",
        "next.arrived_at AS valid_to",
        "size + coalesce(weight - 1, 0) AS requests",
    )


def _history_table(spark: SparkSession, output: str) -> MergedTable:
    schema = (
        "sensor string, first_seq bigint, ingestor_id bigint, gateway_id bigint, "
        "valid_from timestamp, valid_to timestamp, requests bigint, closed_on date"
    )
    return MergedTable(spark, f"{output}/route_history", schema, ["closed_on"])


def _ledger_table(spark: SparkSession, output: str) -> MergedTable:
    schema = (
        "seq bigint, sensor string, arrived_at timestamp, arrival_date date, "
        "ingestor_id bigint, gateway_id bigint, merge_no int"
    )
    return MergedTable(spark, f"{output}/state/merged_requests", schema, ["merge_no"])
