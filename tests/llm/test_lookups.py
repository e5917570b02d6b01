import re

import pytest
from pyspark.sql.functions import col, expr

from gaugeway.llm import lookups
from gaugeway.llm.lookups import join_with_prefilter, anti_join_keys
from tests.llm.corpus import documents, get_executed_plan, with_clashing_columns
from tests.support.tables import collect_sorted_tuples, values

IDS = [None, 0, 0, *range(-3000, 3000)]
LOOKUP_IDS = range(-1500, 4500, 3)


@pytest.fixture(params=["broadcast", "filtered", "crowded filter", "no filter"])
def any_size(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr("gaugeway.operators.skew.MAX_BROADCAST_BYTES", 0)
    max_pages = {"crowded filter": 1, "no filter": 0}.get(
        request.param, lookups.MAX_PAGES
    )
    monkeypatch.setattr(lookups, "MAX_PAGES", max_pages)


def test_results_match_standard_joins(spark, any_size):
    docs = documents(spark, ["text"] * len(IDS), IDS)
    docs = with_clashing_columns(docs, "paired", "passes", "entry", "page", "_route")
    lookup_df = documents(spark, ["note"] * 2001, [None, *LOOKUP_IDS]).toDF(
        "doc_id", "note"
    )
    matched_ids = sorted(n for n in IDS[1:] if n in LOOKUP_IDS)

    matched_df = join_with_prefilter(docs, lookup_df, "doc_id")
    assert sorted(matched_df.columns) == sorted([*docs.columns, "note"])
    assert values(matched_df, "doc_id") == matched_ids

    with_extra_rows_df = join_with_prefilter(
        docs, lookup_df, "doc_id", also=expr("coalesce(doc_id, 2999) = 2999")
    )
    expected = [(None, None), *((n, "note") for n in matched_ids), (2999, None)]
    assert collect_sorted_tuples(with_extra_rows_df, "doc_id", "note") == expected

    unmatched_df = anti_join_keys(docs, col("doc_id"), lookup_df.select("doc_id"))
    assert unmatched_df.columns == docs.columns
    assert values(unmatched_df, "doc_id") == [
        None,
        *sorted(n for n in IDS[1:] if n not in LOOKUP_IDS),
    ]


def test_empty_tables(spark, any_size):
    df, empty_df = spark.range(3), spark.range(0)
    assert join_with_prefilter(df, empty_df, "id").isEmpty()
    assert join_with_prefilter(empty_df, df, "id").isEmpty()
    assert values(anti_join_keys(df, col("id"), empty_df), "id") == [0, 1, 2]


def test_prefilter_excludes_most_unmatched_rows_from_shuffle(spark, monkeypatch):
    shuffled_counts = []
    split_join = lookups.split_join

    def spy_split_join(df, *args):
        shuffled_counts.append(df.count())
        return split_join(df, *args)

    monkeypatch.setattr("gaugeway.operators.skew.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "split_join", spy_split_join)
    df = spark.range(200_000)
    lookup_df = spark.range(0, 200_000, 20)
    results = [
        join_with_prefilter(df, lookup_df, "id"),
        anti_join_keys(df, col("id"), lookup_df),
    ]
    assert [result.count() for result in results] == [10_000, 190_000]
    assert len(shuffled_counts) == 2 and max(shuffled_counts) < 12_000
    assert not any(
        re.search("Python|Arrow|NestedLoop", get_executed_plan(result))
        for result in results
    )
