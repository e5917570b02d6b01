import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gaugeway.llm.queries import read_corpus
from tests.llm.corpus import CLASHING_NAMES
from tests.support.tables import collect_sorted_tuples, values

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po"]


def sentence(count, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(count))


def write_folder(output_dir, docs, labels, benchmark_items):
    def write_table(name, fields, records):
        schema = pa.schema(fields | dict.fromkeys(CLASHING_NAMES, pa.string()))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in records], schema
        )
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")

    write_table(
        "documents",
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        docs,
    )
    write_table("labels", {"doc_id": pa.int64(), "toxic": pa.int32()}, labels)
    write_table(
        "benchmark", {"item_id": pa.int64(), "text": pa.string()}, benchmark_items
    )
    return str(output_dir)


@pytest.fixture
def folder(tmp_path):
    # The language and its only toxic word ("zurg") are synthetic test data.
    docs = [(n, sentence(80, n) + " zurg" * (n < 10), "ka") for n in range(40)]
    docs += [(100, None, "ka"), (101, "", None), (102, "Совсем другой язык", None)]
    docs += [(103, f"{sentence(60_000, 103)} zurg", None)]
    docs += [(104, docs[20][1], None), (105, docs[21][1] + " kalomi", None), docs[22]]
    docs += [(106, f"{sentence(50, 106)} {sentence(20, 999)}", None)]
    docs += [(107, sentence(60_000, 107), None), (None, sentence(30, 108), None)]
    labels = [(n, int(n < 10)) for n in range(40)]
    return write_folder(tmp_path, docs, labels, [(1, sentence(20, 999))])


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = read_corpus(spark, folder, "documents")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert output_df.schema == docs.schema
        assert set(collect_sorted_tuples(output_df)) <= set(collect_sorted_tuples(docs))
        removed_ids[name], docs = values(docs.exceptAll(output_df), "doc_id"), output_df
    assert removed_ids == {
        "language_id": [100, 101, 102],
        "toxicity": [*range(10), 103],
        "near_dedup": [22, 104, 105],
        "decontamination": [106],
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert set(values(packed_df, "doc_id")) == {*range(10, 40), 107, None}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_folder(tmp_path, [], [], []))
    assert packed_df.isEmpty()
    assert "sequence_id" in packed_df.columns
