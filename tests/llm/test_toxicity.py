import math
import random
import statistics

import pyarrow as pa
import pytest

from gaugeway.llm import queries
from gaugeway.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity,
    score_toxicity,
)
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.tables import group_rows, rows, collect_sorted_tuples, values

# The abusive words are made up for the test.
MODEL = SeverityModel(
    {"blorp": 1.0, "zürg": 4.0}, [0, 1, 3], [2.0, 4.5], ("zürg",), 0.25
)


def labels(spark, doc_grades):
    return table(spark, {"doc_id": pa.int64(), "grade": pa.int32()}, doc_grades)


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def test_severity_is_expected_value_of_grade(spark):
    scores = {None: 0, "": 0, "blorps": 0, "Blorp! blorp": 1, "(ZÜRG)": 4.25}
    scores[f"blorp {random_text(200_000)} zürg"] = 5.25
    expected = [
        (
            n,
            pytest.approx(sigmoid(x - 2) + 2 * sigmoid(x - 4.5)),
            pytest.approx(sigmoid(x - 2)),
        )
        for n, x in enumerate(scores.values())
    ]
    scored_df = score_toxicity(documents(spark, list(scores)), MODEL)
    assert collect_sorted_tuples(scored_df, "doc_id", "severity", "p_toxic") == expected
    assert collect_sorted_tuples(scored_df, "grade", "toxic") == [(0, False)] * 4 + [
        (1, True),
        (3, True),
    ]


def test_fit_recovers_shared_weights_and_ordered_thresholds(spark):
    rng = random.Random(1)
    weights = {"blorp": 1.5, "snark": 2.5, "zurg": 4}
    thresholds = [2, 3, 5]
    texts, grades = [], []
    for n in range(8000):
        toxic_words = [word for word in weights if rng.random() < 0.1]
        uniform_draw = rng.random()
        latent = sum(map(weights.get, toxic_words)) + math.log(
            uniform_draw / (1 - uniform_draw)
        )
        texts.append(" ".join([random_text(10, n, vocabulary=50), *toxic_words]))
        grades.append((n, sum(latent > threshold for threshold in thresholds)))
    model = fit_severity(documents(spark, texts), labels(spark, grades))
    assert model.grades == [0, 1, 2, 3]
    assert model.weights == pytest.approx(weights, abs=0.25)
    assert model.thresholds == pytest.approx(thresholds, abs=0.25)


def test_classifies_and_grades_held_out_documents(spark, large_sample_dir):
    docs, labels_df = (
        queries.read_corpus(spark, large_sample_dir, t) for t in ("documents", "labels")
    )
    model = fit_severity(
        docs, labels_df.filter("doc_id % 4 > 0"), "toxic", toxic_grades=3
    )
    ground_truth_df = labels_df.filter("doc_id % 4 = 0").withColumnRenamed(
        "toxic", "truth"
    )
    held_out_df = docs.join(ground_truth_df, "doc_id")
    predictions_by_label = group_rows(
        rows(score_toxicity(held_out_df, model).drop("text")), "truth"
    )
    assert statistics.fmean(row["toxic"] for row in predictions_by_label[(1,)]) >= 0.85
    assert statistics.fmean(row["toxic"] for row in predictions_by_label[(0,)]) <= 0.01
    assert {row["grade"] for row in predictions_by_label[(1,)]} >= {1, 2, 3}


def test_fit_handles_duplicate_conflicting_null_and_unmatched_labels(spark):
    docs = documents(spark, ["zurg you", "you", None, ""] * 20)
    doc_grades = [(n, int(n % 4 == 0)) for n in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 2),
    ]
    model = fit_severity(
        with_clashing_columns(docs, "grade"), labels(spark, doc_grades * 2)
    )
    assert (model.grades, model.triggers) == ([0, 1], ("zurg",))
    assert values(drop_toxic(docs, model), "doc_id") == [n for n in range(80) if n % 4]


@pytest.mark.parametrize(
    ("given", "toxic"),
    [([], False), ([(0, 2)], True), ([(0, 1), (1, 0), (2, 0)], False)],
)
def test_too_few_labels_produce_constant_model(spark, given, toxic):
    docs = documents(spark, ["a", "b", None])
    model = fit_severity(docs, labels(spark, given), toxic_grades=3)
    assert values(score_toxicity(docs, model), "toxic") == [toxic] * 3


def test_filtering_preserves_duplicate_rows_and_colliding_columns(spark):
    docs = documents(spark, ["fine", "fine", "zürg", None], [1, 1, None, None])
    input_df = with_clashing_columns(docs, "toxic", "severity")
    filtered_df = drop_toxic(input_df, MODEL)
    assert collect_sorted_tuples(filtered_df, "doc_id", "toxic") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert score_toxicity(input_df, MODEL).columns == [
        *input_df.columns,
        "grade",
        "p_toxic",
    ]
    assert score_toxicity(documents(spark, []), MODEL).isEmpty()
