import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gaugeway.llm import queries
from gaugeway.llm.packing import (
    best_fit,
    fill_sequences,
    pack_documents,
    training_costs,
)
from gaugeway.llm.tokens import Tokenizer
from tests.llm.corpus import documents, random_text, table, with_clashing_columns
from tests.support.tables import group_rows, load, rows, collect_sorted_tuples

COSTS = {4: 5, 10: 10, 16: 20}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def lengths(spark, pairs):
    return table(spark, {"doc_id": pa.int64(), "n_tokens": pa.int64()}, pairs)


def assert_well_packed(placements, costs):
    for chunks in group_rows(placements, "sequence_id").values():
        used_tokens = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
            assert chunk["offset"] == used_tokens
            used_tokens += chunk["n_tokens"]
        assert {chunk["capacity"] for chunk in chunks} == {
            min(c for c in costs if c >= used_tokens)
        }


def test_best_fit_matches_worked_example():
    # 12 requires the largest bin. 7 opens the bin with the lowest cost per token, which is the best
    # fit for the first 3. The second 3 goes in the largest bin, and the bin for 2 is downsized last.
    assert best_fit([12, 7, 3, 3, 2], COSTS) == (
        [0, 1, 1, 0, 2],
        [0, 0, 7, 12, 0],
        [16, 10, 4],
    )


def test_best_fit_matches_linear_scan():
    sizes = sorted(random.Random(1).choices(range(1, 17), k=500), reverse=True)
    free_space, expected = [], []
    for size in sizes:
        if not any(free >= size for free in free_space):
            free_space.append(10 if size <= 10 else 16)
        expected.append(
            min((free, n) for n, free in enumerate(free_space) if free >= size)[1]
        )
        free_space[expected[-1]] -= size
    assert best_fit(sizes, COSTS)[0] == expected


def test_handles_edge_case_rows_and_column_collisions(spark):
    docs = lengths(
        spark, [(1, None), (2, 0), (3, -1), (4, 5), (4, 5), (None, 3), (5, 35), (6, 16)]
    )
    packed_df = pack_documents(
        with_clashing_columns(docs, "piece", "pool", "offset"), COSTS
    )
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "token_start", "n_tokens"
    ) == [
        (None, 0, 0, 3),
        *[(4, 0, 0, 5)] * 2,
        *[(5, 0, 0, 16), (5, 1, 16, 16), (5, 2, 32, 3)],
        (6, 0, 0, 16),
    ]
    assert_well_packed(rows(packed_df), COSTS)


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = lengths(spark, [(n, 1 + n % 3) for n in range(900)])
    single_partition, multi_partition = (
        collect_sorted_tuples(pack_documents(docs.repartition(n), COSTS, pool_size=50))
        for n in (1, 7)
    )
    assert single_partition == multi_partition


@pytest.mark.parametrize("doc_id", [7, None])
def test_distributes_duplicate_rows_across_pools(spark, doc_id):
    placements = rows(
        pack_documents(lengths(spark, [(doc_id, 5)] * 1001), COSTS, pool_size=50)
    )
    assert len(placements) == 1001
    assert_well_packed(placements, COSTS)
    assert (
        max(Counter(chunk["sequence_id"] >> 32 for chunk in placements).values()) < 100
    )


def test_handles_empty_table_and_rejects_empty_costs(spark):
    assert pack_documents(lengths(spark, []), COSTS).isEmpty()
    with pytest.raises(ValueError, match="costs"):
        pack_documents(lengths(spark, []), {})


def test_per_word_encoding_matches_full_text_encoding(spark, tokenizer):
    rng = random.Random(2)
    fragments = [*"   \n\t\xa0\u2003\u3000\x1f", "'s", "ab", "é", "7", "!"]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
        random_text(50_000),
    ]
    text_col = col("text")
    encode = tokenizer.encoding().encode_ordinary
    columns = [
        tokenizer.encode(text_col).alias("tokens"),
        tokenizer.count(text_col).alias("count"),
    ]
    expected = [[*encode(text or ""), tokenizer.end_of_text] for text in texts]
    actual = collect_sorted_tuples(documents(spark, texts).select("doc_id", *columns))
    assert actual == [(n, tokens, len(tokens)) for n, tokens in enumerate(expected)]


def test_texts_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [None, "", "äx" * 200_000, *(random_text(n * n) for n in range(30))]
    costs = training_costs()
    docs = documents(spark, texts).withColumn("tokens", tokenizer.encode(col("text")))
    packed_df = pack_documents(
        docs.withColumn("n_tokens", tokenizer.count(col("text"))), costs
    )
    sequences = {
        row["sequence_id"]: row
        for row in rows(fill_sequences(packed_df, docs, costs, -1))
    }
    restored = [[] for _ in texts]
    for doc_id, _, _, n_tokens, sequence_id, capacity, offset in collect_sorted_tuples(
        packed_df
    ):
        sequence = sequences[sequence_id]
        assert len(sequence["tokens"]) == capacity
        assert (doc_id, offset) in zip(sequence["ids"], sequence["offsets"])
        restored[doc_id] += sequence["tokens"][offset : offset + n_tokens]
    decode = tokenizer.encoding().decode
    assert [decode(tokens[:-1]) for tokens in restored] == [
        text or "" for text in texts
    ]


def test_sample_packing_preserves_token_counts_with_high_utilization(
    spark, sample_dir, tokenizer
):
    placements = rows(queries.packed_sequences(spark, sample_dir))
    encode = tokenizer.encoding().encode
    assert_well_packed(placements, training_costs())
    token_counts = {
        n: sum(c["n_tokens"] for c in chunks)
        for (n,), chunks in group_rows(placements, "doc_id").items()
    }
    docs = load(sample_dir, "documents")
    assert token_counts == {row["doc_id"]: len(encode(row["text"])) + 1 for row in docs}
    capacities = [
        capacity for _, capacity in group_rows(placements, "sequence_id", "capacity")
    ]
    assert len(set(capacities)) >= 3
    assert sum(token_counts.values()) > 0.98 * sum(capacities)
