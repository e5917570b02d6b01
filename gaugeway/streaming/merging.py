"""Run a streaming job on multiple sources merged in arrival order."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager, nullcontext
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from gaugeway.functions.timestamps import SECOND
from gaugeway.operators.merge import merge_streams
from gaugeway.session import run_concurrently
from gaugeway.sources.filesystem import FileSystem
from gaugeway.sources.scratch import columnar
from gaugeway.sources.versioned import BatchId
from gaugeway.streaming.runner import Pacing, StreamJob
from gaugeway.streaming.state import StateTable

# Control markers are input rows so that a retried batch sees them too. _END signals end of input.
# _NUDGE only triggers a batch, in which sources with no new data are detected as idle.
_END, _NUDGE = "(end)", "(nudge)"
_RETAINED_MARKS = 8


def start_merged(
    streams: Mapping[str, DataFrame],
    process_batch: Callable[[DataFrame, BatchId], None],
    output: str,
    checkpoint: str,
    pacing: Pacing,
    timer_sources: Collection[str] = (),
    batch_context: Callable[[], AbstractContextManager] = nullcontext,
) -> StreamJob:
    """Merge ``streams`` and call ``process_batch`` on rows once the watermark has passed them.

    Rows are tagged with their ``source``. Each source is ordered by ``arrived_at``, but a batch may
    read a different time range from each, so rows are buffered until all active sources have
    advanced past them. A source with no new rows is idle and does not hold back the watermark; any
    rows it delivers later are still processed.

    Streams named in ``timer_sources`` contain future-dated rows, which are buffered until due.
    """
    merged = merge_streams(streams)
    spark = merged.sparkSession
    marker_dir = f"{output}/state/marks"
    schema = ", ".join(f"{name} {dtype}" for name, dtype in merged.dtypes)
    buffer_table = StateTable(spark, f"{output}/state/held_rows", schema)
    fs = FileSystem(spark, marker_dir)
    marker_ids = deque()
    fs.make_folder(marker_dir)

    def write_marker(marker: str) -> None:
        marker_ids.append(uuid.uuid4().hex)
        fs.write_text(f"{marker_dir}/_{marker_ids[-1]}", marker)
        fs.rename(f"{marker_dir}/_{marker_ids[-1]}", f"{marker_dir}/{marker_ids[-1]}")
        if len(marker_ids) > _RETAINED_MARKS:
            fs.delete(f"{marker_dir}/{marker_ids.popleft()}")

    def process_ready_rows(batch_df: DataFrame, batch: BatchId) -> None:
        buffered = buffer_table.read_before(batch).withColumn("_fresh", lit(False))
        arrivals = batch_df.withColumn("_fresh", lit(True)).union(buffered)
        # A numeric predicate is pushed down to the file scan and skips all but the newest pages.
        arrivals = arrivals.withColumn("arrived_at", unix_micros("arrived_at"))
        progress = Observation()
        observed = arrivals.observe(
            progress, *_progress_aggregates(streams, timer_sources)
        )
        with columnar(observed.drop("_fresh")) as staged:
            is_ready, any_active = _watermark_condition(
                progress.get, pacing.max_wait_seconds
            )
            events = staged.filter(~col("source").isin(_END, _NUDGE))
            ready, pending = (
                events.filter(condition).withColumn(
                    "arrived_at", timestamp_micros("arrived_at")
                )
                for condition in (is_ready, ~is_ready)
            )
            run_concurrently(
                spark,
                lambda: process_batch(ready, batch),
                lambda: buffer_table.replace(pending, batch),
            )
        if pacing.interval and any_active:
            write_marker(_NUDGE)

    is_bounded = not pacing.interval and not pacing.more_to_come
    if pacing.interval and buffer_table.exists():
        write_marker(_NUDGE)
    elif is_bounded and not pacing.source_options():
        write_marker(_END)
    on_backlog_complete = (
        (lambda: write_marker(_END)) if is_bounded and pacing.source_options() else None
    )
    stream_with_markers = merged.unionByName(
        spark.readStream.text(marker_dir).toDF("source"), True
    )
    return StreamJob(
        stream_with_markers,
        process_ready_rows,
        checkpoint,
        pacing,
        on_backlog_complete,
        batch_context,
    )


def _progress_aggregates(
    sources: Collection[str], timer_sources: Collection[str]
) -> list[Column]:
    """Build the aggregate expressions that track the progress of the non-timer sources.

    ``ended`` flags end of input, ``newest`` is the latest arrival time overall, and ``reached``
    holds each source's latest arrival time among the new rows.
    """
    source = col("source")
    arrived_at = col("arrived_at")
    log_sources = [name for name in sources if name not in timer_sources]
    latest_per_source = [
        F.max(when(col("_fresh") & (source == name), arrived_at))
        for name in log_sources
    ]
    return [
        bool_or(source == _END).alias("ended"),
        F.max(when(~source.isin(*timer_sources), arrived_at)).alias("newest"),
        array(*latest_per_source).alias("reached"),
    ]


def _watermark_condition(
    progress: Mapping[str, Any], max_wait_seconds: int | None
) -> tuple[Column, bool]:
    """Return a predicate for rows before the watermark, and whether any source is active."""
    if progress["ended"]:
        return lit(True), False
    if (latest_us := progress["newest"]) is None:
        return lit(False), False
    active_watermarks = [
        arrival_us for arrival_us in progress["reached"] if arrival_us is not None
    ]
    watermark = min(active_watermarks, default=latest_us + 1)
    if max_wait_seconds is not None:
        watermark = max(watermark, latest_us - max_wait_seconds * SECOND)
    return col("arrived_at") < watermark, bool(active_watermarks)
