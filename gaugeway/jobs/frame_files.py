"""Read and write frame files in the subscriber format: tab-separated ``seq`` and frame per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeway.operators.encode import decode_frames

FRAME_LINE_SCHEMA = "seq bigint, frame string"


def write_frame_files(frames: DataFrame, path: str) -> None:
    """Write frames to a new directory. JSON escapes tabs and newlines, so no quoting is needed."""
    frames.selectExpr(r"concat(seq, '\t', frame)").write.text(path)


def read_frame_files(spark: SparkSession, path: str) -> DataFrame:
    """Load saved frames as typed requests, restoring the zero values that frames omit."""
    return decode_frames(
        spark.read.schema(FRAME_LINE_SCHEMA).csv(path, sep="\t", quote="")
    )
