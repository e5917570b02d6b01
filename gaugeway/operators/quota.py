"""Load shedding: each quota window admits its earliest rows up to a capacity and drops the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, lit, row_number, when

from gaugeway.functions.timestamps import period_start
from gaugeway.operators.skew import (
    rare_join,
    repartition_with_salt,
    salted_group_size,
    split_join,
)
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings

INGESTOR_WINDOW_KEYS = ["ingestor_id", "window_start"]
GATEWAY_WINDOW_KEYS = ["gateway_id", "window_start"]


def arrival_order(df: DataFrame) -> list[str]:
    """Return a log's sort columns. In a merged feed, ``source`` is the final tie-breaker."""
    return (
        ["arrived_at", "seq", "source"]
        if "source" in df.columns
        else ["arrived_at", "seq"]
    )


def assign_slots(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    capacity: Column,
    slot_col: str = "slot",
) -> DataFrame:
    """Number the first ``capacity`` rows of each group from 1; the remaining rows get null.

    A burst can skew any share of the rows into one group, so each group is first ranked within
    salted slices. A row over capacity in its own slice is also over capacity overall, so it stays
    in that slice. Only the remaining rows, at most ``capacity`` per slice, are ranked together.
    """
    rank = row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    within_capacity = col(slot_col) <= capacity
    return (
        repartition_with_salt(df, keys, by=order)
        .withColumn(slot_col, rank)
        .withColumn("_slice", when(~within_capacity, col("_slice")))
        .withColumn(slot_col, rank)
        .withColumn(slot_col, when(within_capacity & isnull("_slice"), col(slot_col)))
        .drop("_slice")
    )


def with_window(df: DataFrame, settings: RelaySettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``window_start``, the start of the quota window in which each row arrived."""
    return df.withColumn("window_start", period_start("arrived_at", settings.window))


def with_capacity(
    df: DataFrame, ingestors: DataFrame, settings: RelaySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``capacity``: the ingestor's queue size if positive, otherwise the default."""
    queue_sizes = ingestors.filter("queue_size > 0").select("ingestor_id", "queue_size")
    capacity = expr(f"coalesce(queue_size, {settings.queue_capacity}L)")
    joined = split_join(df, queue_sizes, ["ingestor_id"], "left")
    return joined.withColumn("capacity", capacity).drop("queue_size")


def window_loads(
    readings: DataFrame,
    ingestors: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the received, processed and dropped readings per ingestor and window.

    The counts do not depend on which rows are admitted, so no ranking is needed.
    """
    grouped = with_window(readings, settings).groupBy(INGESTOR_WINDOW_KEYS)
    return split_load(grouped.agg(expr("count(*) AS readings")), ingestors, settings)


def split_load(
    counts: DataFrame, ingestors: DataFrame, settings: RelaySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split each window's ``readings`` count into ``processed`` and ``dropped``."""
    return with_capacity(counts, ingestors, settings).selectExpr(
        "*",
        "least(readings, capacity) AS processed",
        "greatest(readings - capacity, 0) AS dropped",
    )


def shed_load(
    readings: DataFrame,
    ingestors: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
    used_slots: DataFrame | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Apply each ingestor's quota to valid readings, adding ``window_start`` and ``admitted``.

    Only rows in overloaded windows are shuffled and ranked. Finding them evaluates ``readings``
    three times, so materialize it first if it is expensive. Streaming callers pass ``used_slots``,
    the slots consumed by earlier batches per ingestor and window. Passing each window's precomputed
    ``count`` and ``capacity`` as ``loads`` saves one evaluation.
    """
    windowed = with_window(readings, settings)
    if loads is None:
        loads = with_capacity(
            windowed.groupBy(INGESTOR_WINDOW_KEYS).count(), ingestors, settings
        )
    unranked, ranked = _rank_overloaded_windows(
        windowed, loads, INGESTOR_WINDOW_KEYS, used_slots
    )
    return unranked.withColumn("admitted", lit(True)).unionByName(
        ranked.selectExpr("* EXCEPT (slot)", "slot IS NOT NULL AS admitted")
    )


def shed_hub_load(
    requests: DataFrame,
    settings: RelaySettings = DEFAULT_SETTINGS,
    used_slots: DataFrame | None = None,
    order: Sequence[str] = (),
    *,
    counts: DataFrame | None = None,
    uses_slots: bool = False,
) -> DataFrame:
    """Apply each gateway's quota to its requests, adding ``window_start`` and ``passed``.

    ``slot`` numbers each window's passed requests from 1, by ``order`` or else by arrival. Windows
    within quota are bounded in size, so they are ranked in one pass, or not at all if ``slot`` is
    unused. ``requests`` is evaluated three times. Streaming callers pass ``used_slots``, the slots
    consumed by earlier batches per gateway and window.

    Passing each window's precomputed ``count`` as ``counts`` saves one evaluation. Callers that
    read ``slot`` usually save another by setting ``uses_slots``: overloaded windows too small to
    benefit from salting are then ranked and capped in the same pass as the windows within quota.
    """
    windowed = with_window(requests, settings)
    capacity = settings.hub_capacity
    if counts is None:
        counts = windowed.groupBy(GATEWAY_WINDOW_KEYS).count()
    loads = counts.withColumn("capacity", lit(capacity))
    # Even with salting, up to this many rows per window reach a single task for the final ranking.
    salt_threshold = salted_group_size(requests, capacity) if uses_slots else 0
    unranked, ranked = _rank_overloaded_windows(
        windowed, loads, GATEWAY_WINDOW_KEYS, used_slots, order, salt_threshold
    )
    window_spec = Window.partitionBy(GATEWAY_WINDOW_KEYS).orderBy(
        *order or arrival_order(requests)
    )
    numbered = unranked.withColumns(
        {"slot": row_number().over(window_spec), "passed": lit(True)}
    )
    if uses_slots:
        passed = expr(
            f"slot <= {capacity} OR gateway_id IS NULL OR window_start IS NULL"
        )
        numbered = numbered.withColumns(
            {"slot": when(passed, col("slot")), "passed": passed}
        )
    return numbered.unionByName(ranked.selectExpr("*", "slot IS NOT NULL AS passed"))


def _rank_overloaded_windows(
    df: DataFrame,
    loads: DataFrame,
    window_keys: list[str],
    used_slots: DataFrame | None,
    order: Sequence[str] = (),
    salt_threshold: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(unranked, ranked)``, assigning slots only in overloaded windows.

    A window is overloaded if its ``count`` exceeds its remaining ``capacity``. Windows with no used
    slots and at most ``salt_threshold`` rows are left unranked even if overloaded.
    """
    free_slots = col("capacity")
    if used_slots is not None:
        loads = loads.join(used_slots.select(*window_keys, "used"), window_keys, "left")
        free_slots -= expr("coalesce(used, 0)")
    if salt_threshold:
        loads = loads.filter(
            (free_slots < col("capacity")) | (col("count") > salt_threshold)
        )
    overloaded_windows = loads.filter(col("count") > free_slots).select(
        *window_keys, free_slots.alias("_room")
    )
    joined = rare_join(df, overloaded_windows, window_keys, "left")
    overloaded_rows = joined.filter("_room IS NOT NULL")
    ranked = assign_slots(
        overloaded_rows, window_keys, order or arrival_order(df), col("_room")
    )
    return joined.filter("_room IS NULL").select(df.columns), ranked.select(
        *df.columns, "slot"
    )
