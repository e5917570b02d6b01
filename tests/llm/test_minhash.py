import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gaugeway.llm import linking, queries
from gaugeway.llm.minhash import MinHash, drop_near_duplicates, cluster_near_duplicates
from gaugeway.llm.prefixes import prefix_components
from tests.llm.corpus import (
    documents,
    random_text,
    run_reference_sql,
    table,
    with_clashing_columns,
    words,
)
from tests.support.tables import assert_same_rows, rows, collect_sorted_tuples, values


def naive_clusters(texts, shingle_size):
    """Cluster texts by brute-force pairwise Jaccard similarity at a threshold of 0.8."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    start_ranges = [
        range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        for tokens in tokenized
    ]
    shingles = [
        {tuple(tokens[i : i + shingle_size]) for i in starts}
        for tokens, starts in zip(tokenized, start_ranges)
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingles[n]), root, root == n, 1) for n, root in enumerate(roots)]


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"e{rng.getrandbits(40)}"
    return edited


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    actual = rows(queries.near_duplicates(spark, sample_dir))
    assert not all(row["kept"] for row in actual)
    assert_same_rows(actual, run_reference_sql(sample_dir, "near_duplicates"))


def test_groups_exceeding_block_size_preserve_clusters(spark, monkeypatch):
    monkeypatch.setattr("gaugeway.operators.skew.MAX_BROADCAST_BYTES", 0)
    rng, variants = random.Random(3), [words(100)]
    while len(variants) < 240:
        variants.append(
            apply_random_edits(
                rng.choice(variants[:30]), rng.choice([0, 1, 2, 4, 5, 6, 7]), rng
            )
        )
    source_words = words(400, seed=1)
    texts = [
        " ".join(tokens)
        for tokens in (*variants, *(source_words[i : i + 60] for i in range(0, 300, 5)))
    ]
    rng.shuffle(texts)
    expected = naive_clusters(texts, 2)
    assert 10 < sum(row[3] for row in expected) < 100
    small_block_config = MinHash(shingle_words=2, block_size=8)
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(documents(spark, texts), small_block_config)
        )
        == expected
    )


def test_edge_case_texts_and_similarity_threshold_boundary(spark):
    base = words(14, seed=2)
    long_text = random_text(150_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "One",
        "one ",
        "É",
        "é",
        "a b c",
        "A\x0bB\nc",
        "a\xa0b c",
    ]
    # The base has 10 shingles: a subset of 8 exactly meets the threshold, and one of 7 does not.
    texts += [
        " ".join(base),
        " ".join(base[:12]),
        " ".join(base[3:]),
        "ha " * 5,
        "ha " * 99,
    ]
    texts += [long_text, long_text + " end", long_text[: len(long_text) // 2]]
    actual = collect_sorted_tuples(cluster_near_duplicates(documents(spark, texts)))
    assert actual == naive_clusters(texts, 5)
    assert [row[2] for row in actual[11:]] == [11, 11, 13, 14, 14, 16, 16, 18]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_deduplication_keeps_one_row_per_cluster_with_all_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("gaugeway.operators.skew.MAX_BROADCAST_BYTES", broadcast_limit)
    texts = [random_text(50), random_text(50) + " more", "x", "x", "y", "y", None, None]
    docs = with_clashing_columns(
        documents(spark, texts, [5, 2, 7, 7, None, None, 8, 9])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, None, 2, 7, 8, 9)
    ]


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=0)


def test_skewed_group_of_similar_members_uses_small_tiles_and_linear_work(spark):
    group_size = 3000
    payload_count = spark.sparkContext.accumulator(0)

    def make_match_all_predicate(payloads):
        assert len(payloads) < 200
        payload_count.add(len(payloads))
        return lambda index, candidates: candidates >= 0

    fields = dict.fromkeys(["group", "id", "bytes"], pa.int64())
    members_df = linking.plan_candidate_groups(
        table(spark, fields, [(1, n, 1) for n in range(group_size)]), 100
    )
    edges_df = linking.find_spanning_edges(
        members_df.selectExpr("*", "X'00' AS payload"), make_match_all_predicate
    )
    assert (
        Counter(values(edges_df.distinct(), "root")).most_common(1)[0][1]
        == group_size - 1
    )
    assert payload_count.value < 1.5 * group_size


def test_duplicate_and_blank_rows_with_same_id_form_one_document(spark):
    texts = [*[random_text(50)] * 300, None, "", random_text(50) + " more", None]
    result_df = cluster_near_duplicates(documents(spark, texts, [*[1] * 302, 2, 2]))
    assert collect_sorted_tuples(result_df) == [
        (1, 46, 1, True, 302),
        (2, 47, 1, False, 2),
    ]


def test_splits_oversized_group_with_shared_passage_and_preserves_clusters(
    spark, monkeypatch
):
    rng = random.Random(5)
    passage = words(80)
    component_dfs = []
    pages = [passage + words(rng.randrange(12, 30), seed) for seed in range(1, 301)]
    pages += [
        apply_random_edits(rng.choice(pages), rng.choice([1, 2, 3]), rng)
        for _ in range(60)
    ]
    texts = [" ".join(page) for page in pages]

    def spy_prefix_components(groups_df, threshold):
        component_dfs.append(prefix_components(groups_df, threshold))
        return component_dfs[-1]

    monkeypatch.setattr("gaugeway.llm.minhash.prefix_components", spy_prefix_components)
    actual = collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, texts), MinHash(block_size=8))
    )
    assert actual == naive_clusters(texts, 5)
    assert 300 < sum(row[3] for row in actual) < 350
    assert len(component_dfs) == 1
    assert max(Counter(values(component_dfs[0], "root")).values()) < 8


def test_prefix_filtering_assigns_similar_sets_to_same_component(spark):
    rng = random.Random(6)
    sets = []
    for _ in range(150):
        pool = [rng.getrandbits(64) for _ in range(rng.randrange(1, 12))] + [1, 2, 3]
        sets += [set(rng.sample(pool, len(pool) - rng.randrange(3))) for _ in range(2)]
    fields = dict.fromkeys(["group", "id", "size", "blocks"], pa.int64()) | {
        "payload": pa.binary()
    }
    payloads = [np.array(sorted(hashes), "<u8").tobytes() for hashes in sets]
    group_df = table(
        spark,
        fields,
        [(7, n, len(sets), 20, payload) for n, payload in enumerate(payloads)],
    )
    roots = dict(collect_sorted_tuples(prefix_components(group_df, Fraction(4, 5))))
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 50
    assert all(roots.get(a, a) == roots.get(b, b) for a, b in similar_pairs)
