"""Queries that apply the corpus operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gaugeway.llm.decontamination import find_contamination
from gaugeway.llm.language import fit_profiles, identify_language
from gaugeway.llm.license_catalog import known_licenses
from gaugeway.llm.licenses import scan_licenses
from gaugeway.llm.minhash import MinHash, cluster_near_duplicates
from gaugeway.llm.neighbours import build_index, search, tune_pruning_ratio
from gaugeway.llm.packing import pack_documents, training_costs
from gaugeway.llm.sharding import assign_shards, shard_of
from gaugeway.llm.tokens import Tokenizer
from gaugeway.llm.toxicity import SeverityModel, fit_severity, score_toxicity
from gaugeway.llm.urls import RULE_SCHEMA, apply_url_rules
from gaugeway.sources.inputs import table_path

SHARDS = 8
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return spark.read.parquet(table_path(data_dir, table))


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a model on ``labels`` with four grades: clean, or mildly, clearly or severely toxic."""
    docs, labels = (
        read_corpus(spark, data_dir, table) for table in ("documents", "labels")
    )
    return fit_severity(docs, labels, grade="toxic", toxic_grades=3)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding a shard."""
    docs = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) + 1 AS size",
        "crc32(binary(text)) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = shard_of(col("doc_id"), SHARDS + 1).alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        *docs.columns, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_language(docs, fit_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 80% of their word bigrams."""
    docs = read_corpus(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHash(shingle_words=2)).drop("n_rows")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    docs = read_corpus(spark, data_dir, "documents")
    docs_with_counts = docs.withColumn("n_tokens", Tokenizer().count(col("text")))
    return pack_documents(docs_with_counts, training_costs())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    verdicts = apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full-text license matches and line-level license notices in each document."""
    return scan_licenses(
        read_corpus(spark, data_dir, "documents"), known_licenses(spark)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = score_toxicity(docs, severity_model(spark, data_dir))
    return scored.select("doc_id", "severity", "grade", "p_toxic", "toxic")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    neighbours = search(
        index, embeddings.filter("vec_id % 100 = 0"), tune_pruning_ratio(index)
    )
    return neighbours.toDF("query_id", "rank", "vec_id", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )
