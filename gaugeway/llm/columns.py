"""Column helpers that avoid name collisions between temporary columns and input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that is not in ``df``, ignoring the case of existing columns."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute ``struct`` once and add its fields as columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return a deterministic, uniform sample of up to ``size`` rows with the smallest key hashes.

    A plain top-k would shuffle ``size`` rows from every task to a single task. To avoid that, the
    rows are counted first and prefiltered by hash to about twice the sample size.
    """
    key_hash = xxhash64(*key_cols)
    count, min_hash = df.agg(F.count("*"), F.min(key_hash)).first()
    fraction = (2 * size + 100) / max(count, 1)
    if fraction < 1:
        df = df.filter(key_hash <= max(min_hash, int(fraction * 2**64) - 2**63))
    return df.orderBy(key_hash, *key_cols).limit(size)
