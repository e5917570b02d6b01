import random
import re

import pytest
from pyspark.sql.functions import col

from gaugeway.llm import queries
from gaugeway.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    split_words,
    winnow,
)
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_text,
    run_reference_sql,
    with_clashing_columns,
    words,
)
from tests.support.tables import assert_same_rows, rows, collect_sorted_tuples, values

BENCHMARK_ITEM = random_text(20, seed=99)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def naive_hits(doc, items, window):
    """Return matched word positions and item IDs by brute-force n-gram comparison."""
    positions, item_ids = set(), set()
    for item_id, item in enumerate(items):
        length = min(len(item), window)
        ngrams = [
            item[pos : pos + length] for pos in range(len(item) - length + 1) if item
        ]
        for pos in range(len(doc)):
            if doc[pos : pos + length] in ngrams:
                positions.update(range(pos, pos + length))
                item_ids.add(str(item_id))
    return sorted(positions), sorted(item_ids)


def test_fingerprints_are_sparse_and_cover_every_span(spark):
    docs = documents(spark, [random_text(4000)])
    (fingerprints,) = docs.select(winnow(split_words(col("text")), 13)).first()
    assert [pos for fp in fingerprints for pos in range(fp.first, fp.last + 1)] == list(
        range(3988)
    )
    assert 0.2 < len(fingerprints) / 4000 < 0.3


@pytest.mark.parametrize(("window", "broadcast_limit"), [(13, 10**7), (6, 0)])
def test_contamination_matches_brute_force_on_repetitive_texts(
    spark, monkeypatch, window, broadcast_limit
):
    monkeypatch.setattr("gaugeway.operators.skew.MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(window)
    items = [words(n, n, vocabulary=3 if n > 3 else 9) for n in (*range(16), 25, 40)]
    docs = [words(rng.randrange(30), n + 100, vocabulary=3) for n in range(300)]
    for doc in docs:
        pos = rng.randint(0, len(doc))
        doc[pos:pos] = rng.choice(items)[rng.randrange(2) : rng.randint(11, 40)]
    texts, item_texts = (
        [" ".join(tokens) for tokens in corpus] for corpus in (docs, items)
    )
    input_dfs = documents(spark, texts), benchmark(spark, item_texts)
    actual = collect_sorted_tuples(find_contamination(*input_dfs, window))
    assert len(actual) == len(docs)
    for doc, (_, n_words, n_matched, item_ids, spans, _) in zip(docs, actual):
        positions = [
            pos for span in spans for pos in range(span["start"], span["stop"])
        ]
        assert (positions, item_ids) == naive_hits(doc, items, window)
        assert (n_words, n_matched) == (len(doc), len(positions))


def test_edge_case_texts_and_contamination_threshold_boundary(spark):
    expected_by_text = {
        None: (0, 0, False),
        "": (0, 0, False),
        "_-": (0, 0, False),
        BENCHMARK_ITEM.upper().replace(" ", ",\n"): (20, 20, True),
        " ".join(BENCHMARK_ITEM.split()[:12]): (12, 0, False),
        f"{random_text(380)} {BENCHMARK_ITEM}": (400, 20, True),
        f"{random_text(381)} {BENCHMARK_ITEM}": (401, 20, False),
        f"{random_text(150_000)} {BENCHMARK_ITEM}": (150_020, 20, False),
        f"{BENCHMARK_ITEM} " * 3000: (60_000, 60_000, True),
        "Ça VA, ça va": (4, 2, True),
    }
    items = benchmark(
        spark, [BENCHMARK_ITEM, BENCHMARK_ITEM, None, "", "ça va"], [1, 1, 2, 3, None]
    )
    result_df = find_contamination(
        documents(spark, list(expected_by_text)), items
    ).drop("items", "spans")
    assert [row[1:] for row in collect_sorted_tuples(result_df)] == list(
        expected_by_text.values()
    )


def test_drop_contaminated_handles_null_ids_duplicates_and_column_collisions(spark):
    texts = ["clean", "clean", BENCHMARK_ITEM, BENCHMARK_ITEM, BENCHMARK_ITEM, None]
    ids = [1, 1, 2, 2, None, None]
    docs = with_clashing_columns(documents(spark, texts, ids), "contaminated")
    clean_df = drop_contaminated(
        docs, with_clashing_columns(benchmark(spark, [BENCHMARK_ITEM]), "item")
    )
    assert clean_df.columns == docs.columns
    assert values(clean_df, "text") == [None, "clean", "clean"]


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [BENCHMARK_ITEM])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
    )
    assert collect_sorted_tuples(result_df) == [(0, 20, 0, [], [], False)]


def test_sample_contamination_matches_reference_sql_without_python_udfs(
    spark, sample_dir
):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    expected = run_reference_sql(sample_dir, "benchmark_contamination")
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(rows(result_df), expected)
