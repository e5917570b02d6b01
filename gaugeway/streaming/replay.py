"""Replay stored tables through a streaming job as a sequence of ordered batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from gaugeway.session import scratch_path, spread, run_concurrently
from gaugeway.sources.filesystem import FileSystem
from gaugeway.sources.scratch import splittable_writer
from gaugeway.streaming.runner import Pacing, StreamJob

ROWS_PER_SLICE = 500_000_000
_DAY_MINUTES = 24 * 60


def replay(
    start_job: Callable[..., StreamJob],
    inputs: Mapping[str, DataFrame],
    order_by: str | Mapping[str, str],
    slices: int = 3,
) -> str:
    """Replay ``inputs`` through the job created by ``start_job`` and return its output path.

    Stored tables are unordered, so all inputs are range-partitioned on ``order_by`` using the same
    boundaries. This yields ``slices`` slices of roughly equal size, or more if they would exceed
    ``ROWS_PER_SLICE``. Slices are moved one at a time into the job's source directories, which are
    named after the inputs, and the job is restarted from its checkpoint for each slice.
    """
    order_cols = (
        dict.fromkeys(inputs, order_by) if isinstance(order_by, str) else order_by
    )
    first_name, first_df = next(iter(inputs.items()))
    spark = first_df.sparkSession
    root = scratch_path(spark, "replay")
    fs = FileSystem(spark, root)
    row_count, bounds = _compute_slice_bounds(first_df, order_cols[first_name], slices)
    if row_count > slices * ROWS_PER_SLICE:
        slices = row_count // ROWS_PER_SLICE + 1
        _, bounds = _compute_slice_bounds(first_df, order_cols[first_name], slices)

    def write_slices(name: str) -> None:
        slice_expr = " + ".join(
            ["0", *(f"int(bigint({order_cols[name]}) > {bound})" for bound in bounds)]
        )
        sliced_df = spread(inputs[name], order_cols[name]).withColumn(
            "slice", expr(slice_expr)
        )
        splittable_writer(sliced_df).partitionBy("slice").parquet(
            f"{root}/sliced/{name}"
        )
        fs.make_folder(f"{root}/{name}")

    run_concurrently(spark, *(partial(write_slices, name) for name in inputs))
    locations = {name: f"{root}/{name}" for name in (*inputs, "output", "checkpoint")}
    for slice_index in range(slices):
        for name in inputs:
            if fs.exists(slice_path := f"{root}/sliced/{name}/slice={slice_index}"):
                fs.rename(slice_path, f"{root}/{name}/{slice_index}")
        # A slice covers a much longer time range than a live batch, and its files are unordered.
        has_more_slices = slice_index < slices - 1
        pacing = Pacing(
            bytes_per_batch=0, more_to_come=has_more_slices, state_minutes=_DAY_MINUTES
        )
        start_job(spark, **locations, pacing=pacing).wait()
    return locations["output"]


def _compute_slice_bounds(
    df: DataFrame, order_col: str, slices: int
) -> tuple[int, list[int]]:
    """Return the row count and the upper bound of ``order_col`` for each slice except the last."""
    probabilities = [i / slices for i in range(1, slices + 1)]
    quantiles = percentile_approx(
        col(order_col).cast("long"), probabilities, 300 * slices
    )
    row_count, bounds = df.agg(count("*"), quantiles).first()
    return row_count, (bounds or [])[:-1]
