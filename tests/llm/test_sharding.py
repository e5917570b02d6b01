import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from gaugeway.llm import queries
from gaugeway.llm.sharding import assign_shards, jump_hash, shard_of, write_shards
from tests.llm.corpus import documents, get_executed_plan, with_clashing_columns
from tests.support.tables import group_rows, load, rows, collect_sorted_tuples, values


def naive_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_rows):
    for shard_rows in group_rows(sharded_rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    shard_counts = [1, 2, 9, 1000, 2**31 - 1]
    keys = sorted(
        [0, -1, 2**63 - 1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(500))]
    )
    hash_cols = [jump_hash(col("doc_id"), n).alias(f"of_{n}") for n in shard_counts]
    actual = collect_sorted_tuples(
        documents(spark, [""] * len(keys), keys).select("doc_id", *hash_cols)
    )
    assert actual == [
        (key, *(naive_jump_hash(key, n) for n in shard_counts)) for key in keys
    ]


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(spark):
    shard_cols = [shard_of(col("id"), n).alias(f"of_{n}") for n in (8, 9)]
    assignments = collect_sorted_tuples(spark.range(18_000).select(*shard_cols))
    assert {new for old, new in assignments if new != old} == {8}
    assert all(
        1800 < size < 2200 for size in Counter(new for _, new in assignments).values()
    )


def test_slots_do_not_depend_on_partitioning(spark, configure):
    docs = spark.range(3000).toDF("doc_id")
    baseline = rows(assign_shards(docs, 5))
    assert_contiguous_slots(baseline)
    configure("spark.sql.shuffle.partitions", 61)
    assert collect_sorted_tuples(assign_shards(docs.repartition(3), 5)) == sorted(
        tuple(r.values()) for r in baseline
    )
    assert_contiguous_slots(rows(assign_shards(docs, 2000)))


def test_hot_key_maps_to_one_shard_across_multiple_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(4000).selectExpr("id AS doc_id", "'hot' AS source")
    sharded_df = assign_shards(docs, 4, key="source").withColumn(
        "task", spark_partition_id()
    )
    actual = rows(sharded_df)
    assert len(group_rows(actual, "shard")) == 1
    assert max(map(len, group_rows(actual, "task").values())) < len(actual) / 3
    assert_contiguous_slots(actual)


@pytest.mark.parametrize("hot_id", ["NULL", "-1"])
def test_duplicate_hot_id_rows_are_assigned_slots_across_multiple_tasks(
    spark, configure, hot_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(36_000).selectExpr(f"if(id % 3 = 0, {hot_id}, id) AS doc_id")
    sharded_df = assign_shards(with_clashing_columns(docs, "count"), 4)
    actual = rows(
        sharded_df.selectExpr("doc_id", "shard", "slot", "spark_partition_id() AS task")
    )
    hot_rows = [row for row in actual if row["doc_id"] in (None, -1)]
    assert (len(actual), len(hot_rows), len(group_rows(hot_rows, "shard"))) == (
        36_000,
        12_000,
        1,
    )
    assert max(map(len, group_rows(hot_rows, "task").values())) < len(hot_rows) / 3
    assert_contiguous_slots(actual)


def test_handles_null_keys_duplicate_keys_and_column_name_collisions(spark):
    docs = documents(
        spark, [None, "", "a", "a", "x" * 2_000_000], [None, None, 7, 7, 8]
    )
    actual = rows(assign_shards(with_clashing_columns(docs, "shard", "slot"), 3))
    assert len(actual) == 5
    assert len(group_rows(actual, "doc_id", "shard")) == 3
    assert {(row["order"], row["block"], row["a.b"]) for row in actual} == {
        ("mine",) * 3
    }
    assert_contiguous_slots(actual)


def test_accepts_empty_input_and_rejects_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents(spark, []), 0)


def test_shard_partition_can_be_read_independently(spark, tmp_path):
    sharded_df = assign_shards(spark.range(50).toDF("doc_id"), 2)
    write_shards(sharded_df, f"{tmp_path}/out")
    partition_df = spark.read.parquet(f"{tmp_path}/out/shard=1")
    assert values(partition_df, "doc_id") == values(
        sharded_df.filter("shard = 1"), "doc_id"
    )


def test_sample_documents_are_sharded_in_jvm(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(sharded_df))
    encoded_docs = [
        (row["doc_id"], row["text"].encode()) for row in load(sample_dir, "documents")
    ]
    expected = sorted(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_docs
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert sharded_df.filter("grown_shard NOT IN (shard, 8)").isEmpty()
