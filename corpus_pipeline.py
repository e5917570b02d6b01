"""Turn the documents in a data directory into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
scratch directory and read back, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeway.llm.decontamination import drop_contaminated
from gaugeway.llm.language import fit_profiles, filter_by_language
from gaugeway.llm.minhash import drop_near_duplicates
from gaugeway.llm.packing import pack_documents, training_costs
from gaugeway.llm.queries import read_corpus, severity_model
from gaugeway.llm.tokens import Tokenizer
from gaugeway.llm.toxicity import drop_toxic
from gaugeway.session import get_session, scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language has labelled examples in ``sf_dir``."""
    return filter_by_language(
        docs, fit_profiles(read_corpus(spark, sf_dir, "documents"))
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than clean, based on the labels in ``sf_dir``."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences."""
    with_token_counts = docs.withColumn("n_tokens", Tokenizer().count(col("text")))
    return pack_documents(with_token_counts, training_costs())


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the placements of the kept documents"
    )
    options = parser.parse_args()
    run(get_session("corpus pipeline"), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
