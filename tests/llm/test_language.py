import statistics
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from gaugeway.llm import language, queries
from gaugeway.llm.language import fit_profiles, identify_language, filter_by_language
from tests.llm.corpus import documents, get_executed_plan, table, with_clashing_columns
from tests.support.tables import load, rows, collect_sorted_tuples, values

ENGLISH = "The weather is nice, and the children play in the garden with their dog. "
GERMAN = "Das Wetter ist schön, und die Kinder spielen mit ihrem Hund im Garten. "


def make_labelled_df(spark, pairs):
    return table(spark, {"text": pa.string(), "lang": pa.string()}, pairs)


def naive_profile(text, size):
    def hash_ngram(ngram):
        hash_value = 0
        for char in ngram:
            hash_value = (
                (hash_value + ord(char)) * language.NGRAM_HASH_MULTIPLIER % 2**64
            )
        return hash_value >> 64 - language.NGRAM_HASH_BITS

    normalized = "".join(
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in text
    )
    counts = Counter(
        f" {word} "[pos : pos + n]
        for word in normalized.split()
        for n in range(1, language.MAX_NGRAM_LENGTH + 1)
        for pos in range(len(word) + 3 - n)
    )
    del counts[" "]
    return [
        h
        for _, h in sorted((-n, hash_ngram(ngram)) for ngram, n in counts.items())[
            :size
        ]
    ]


def naive_prediction(text, profiles):
    text_profile = naive_profile(text, profiles.text_size)
    size = profiles.size

    def rank_distance(lang):
        ranks = {h: rank for rank, h in enumerate(profiles.ranked[lang])}
        return sum(
            abs(ranks[h] - rank) if h in ranks else size
            for rank, h in enumerate(text_profile)
        )

    (best_dist, best_lang), (second_dist, _), *_ = sorted(
        (rank_distance(lang), lang) for lang in profiles.ranked
    )
    return (
        best_lang,
        pytest.approx(1 - best_dist / (size * len(text_profile))),
        pytest.approx(1 - best_dist / second_dist),
    )


@pytest.fixture(scope="module")
def profiles(spark):
    pairs = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "fr"),
        ("123", "es"),
        ("unlabelled", None),
    ]
    return fit_profiles(make_labelled_df(spark, pairs))


def test_profiles_and_distances_match_naive_implementation(spark, sample_dir):
    pairs = [(row["text"], row["lang"]) for row in load(sample_dir, "documents")[:120]]
    pairs += [("İstanbul ÉCOLE नमस्ते 你好 a-b", "xx")]
    fitted_profiles = fit_profiles(
        make_labelled_df(spark, pairs).repartition(3), size=400, text_size=50
    )
    for label, profile in fitted_profiles.ranked.items():
        assert profile == naive_profile(
            " ".join(t for t, lang in pairs if lang == label), 400
        )
    texts = [text for text, _ in pairs]
    actual = collect_sorted_tuples(
        identify_language(documents(spark, texts), fitted_profiles).drop("text")
    )
    assert actual == [
        (n, *naive_prediction(text, fitted_profiles)) for n, text in enumerate(texts)
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in load(sample_dir, "documents")}
    actual = rows(queries.document_languages(spark, sample_dir))
    held_out_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in actual if row["held_out"]
    ]
    assert len(actual) == len(labels) < 5 * len(held_out_correct)
    assert statistics.fmean(held_out_correct) >= 0.98
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert list(profiles.ranked) == ["de", "en"]
    result_df = identify_language(
        documents(spark, [None, "", " \n", "12 + 3 €"]), profiles
    )
    assert collect_sorted_tuples(result_df, "lang_pred", "score") == [("und", 0.0)] * 4


def test_classifies_long_text_without_truncation(spark, profiles):
    docs = documents(spark, [ENGLISH * 5000 + GERMAN * 25_000])
    assert values(identify_language(docs, profiles), "lang_pred") == ["de"]


def test_ignores_invalid_utf8_bytes(spark, profiles):
    docs = documents(spark, [GERMAN]).withColumn(
        "text", expr("concat(text, string(X'ff'))")
    )
    assert values(identify_language(docs, profiles), "lang_pred") == ["de"]


def test_ties_resolve_alphabetically_and_are_filtered_out(spark):
    identical_profiles = fit_profiles(
        make_labelled_df(spark, [(ENGLISH, "zz"), (ENGLISH, "aa")])
    )
    assert values(
        identify_language(documents(spark, [ENGLISH]), identical_profiles), "lang_pred"
    ) == ["aa"]
    assert filter_by_language(documents(spark, [ENGLISH]), identical_profiles).isEmpty()


def test_empty_tables(spark, profiles):
    assert identify_language(documents(spark, []), profiles).isEmpty()
    empty_profiles = fit_profiles(make_labelled_df(spark, []))
    result_df = identify_language(documents(spark, [ENGLISH]), empty_profiles)
    assert collect_sorted_tuples(result_df, "lang_pred", "score") == [("und", 0.0)]
    assert filter_by_language(documents(spark, [ENGLISH]), empty_profiles).isEmpty()


def test_filter_preserves_duplicate_rows_and_colliding_columns(spark, profiles):
    texts = [ENGLISH, ENGLISH, GERMAN, None, "###", "Сегодня хорошая погода"]
    docs = with_clashing_columns(
        documents(spark, texts, [1, 1, None, 3, 4, 5]), "score"
    )
    filtered_df = filter_by_language(docs, profiles)
    assert rows(filtered_df) == rows(docs.filter("doc_id = 1 OR doc_id IS NULL"))
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert values(filter_by_language(docs, profiles, ["en"]), "doc_id") == [1, 1]
    assert identify_language(docs, profiles).columns == [
        *docs.columns,
        "lang_pred",
        "margin",
    ]
