"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from gaugeway.llm import sql as corpus_sql
from gaugeway.plans import sql

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "id key kept group order block start result keys words hash n payload".split()
)


def table(spark, fields, records):
    columns = {name: [row[i] for row in records] for i, name in enumerate(fields)}
    return spark.createDataFrame(pa.table(columns, pa.schema(fields)))


def documents(spark, texts, ids=None):
    """Build a documents DataFrame from ``texts``, with IDs starting at 0 by default."""
    records = list(zip(ids or range(len(texts)), texts, strict=True))
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, records)


def with_clashing_columns(df, *extra_names):
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_NAMES, "a.b", *extra_names)}
    )


def words(count, seed=0, vocabulary=10**9):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count, seed=0, vocabulary=10**9):
    return " ".join(words(count, seed, vocabulary))


def run_reference_sql(data_dir, name):
    with duckdb.connect() as db:
        for view in ("documents", "benchmark", "pages"):
            db.execute(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
        return (
            db.sql(sql.load_query_sql(name, corpus_sql.__name__))
            .to_arrow_table()
            .to_pylist()
        )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
