"""Approximate nearest neighbour search by Euclidean distance, over balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Every vector is assigned to its nearest centroid,
and vectors near a boundary are replicated to several. A query traverses a graph of the centroids
and probes only the lists within some ratio of the distance to the nearest one.

For the search, lists are concatenated and partitioned into cells of equal size. Small lists share a
cell, to which a query is sent only once, and an oversized list is spread over many cells.

Duplicate vectors share one posting, and duplicate queries share one search. Their ids are joined
back at the end, so a heavily duplicated vector is never repeatedly compared with itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    explode_outer,
    expr,
    inline_outer,
    lit,
    size,
)

from gaugeway.llm.batches import offsets, ranks_in_runs, run_starts
from gaugeway.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from gaugeway.llm.columns import bounded_sample
from gaugeway.operators.skew import lookup_join, split_join
from gaugeway.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_HIT_SCHEMA = "query_id long, id long, distance double"
_VALUES_PER_BLOCK = 1 << 21
_MAX_SAMPLE_VALUES = 1 << 24
_MIN_SAMPLES_PER_LIST = 16


@dataclass(frozen=True)
class VectorIndex:
    """Distinct ``vectors`` (id, hash, vector), their ``postings``, and posting list ``sizes``.

    Each vector is identified by its smallest id, and ``copies`` (id, hash, copy) holds the ids of
    its duplicates. ``graph`` is None if there are no valid vectors.
    """

    vectors: DataFrame
    copies: DataFrame
    postings: DataFrame
    sizes: np.ndarray
    graph: CentroidGraph | None
    replicas: int
    slack: float


def build_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    list_size: int = 128,
    replicas: int = 3,
    slack: float = 0.05,
    max_sample: int = 131_072,
) -> VectorIndex:
    """Index every valid vector, in posting lists of about ``list_size`` before replication.

    Centroids are fitted on a uniform sample of at most ``max_sample`` vectors and 128 MiB. There is
    at most one list per 16 sampled vectors; beyond that, lists grow instead. A vector is assigned
    to up to ``replicas`` lists whose centroids are at most 1 + ``slack`` times as far as the nearest.

    A row is invalid if its integer id or its vector is null, or the vector is zero, has a null or
    non-finite component, or is not of the most common dimension. Duplicate rows are indexed once.
    """
    valid_vectors = _select_valid_vectors(df, id_column, vector_column)
    dimension_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    dimension, _ = dimension_counts.orderBy(desc("count"), "length").first() or (0, 0)
    vectors, duplicates = _deduplicate_vectors(
        valid_vectors.filter(size("vector") == dimension)
    )
    if not (num_vectors := vectors.count()):
        empty_postings = vectors.selectExpr("0 AS list", "*")
        return VectorIndex(
            vectors, duplicates, empty_postings, np.zeros(0, int), None, replicas, slack
        )

    sampled = bounded_sample(
        vectors, min(max_sample, _MAX_SAMPLE_VALUES // dimension), "id"
    )
    sample = _to_matrix(sampled.toArrow()["vector"].combine_chunks())
    num_lists = math.ceil(
        min(num_vectors / list_size, len(sample) / _MIN_SAMPLES_PER_LIST)
    )
    graph = CentroidGraph(fit_balanced_centroids(sample, num_lists))

    @arrow_udf("array<int>")
    def assign_lists(batch: pa.Array) -> pa.Array:
        list_ids = graph.assign(_to_matrix(batch), replicas, slack).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets((list_ids >= 0).sum(axis=1)), list_ids[list_ids >= 0]
        )

    postings = vectors.select(explode_outer(assign_lists("vector")).alias("list"), "*")
    list_counts = dict(postings.groupBy("list").count().collect())
    sizes = np.array([list_counts.get(list_id, 0) for list_id in range(num_lists)])
    return VectorIndex(vectors, duplicates, postings, sizes, graph, replicas, slack)


def tune_pruning_ratio(
    index: VectorIndex, k: int = 10, recall: float = 0.98, num_queries: int = 200
) -> float:
    """Return the smallest pruning ratio that reaches ``recall`` on ``num_queries`` sampled vectors.

    The ground-truth ``k`` nearest neighbours come from one brute-force scan of all vectors. The
    resulting ratio probes few lists for clustered data, and many for data without structure.
    """
    if index.graph is None:
        return 1.0
    sampled = bounded_sample(index.vectors, num_queries, "id").toArrow()
    query_ids = sampled["id"].to_numpy()
    queries = _to_matrix(sampled["vector"].combine_chunks())
    graph = index.graph
    replicas = index.replicas
    slack = index.slack

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sq_distances = np.concatenate(
            [d for _, d in squared_distances(queries, graph.centroids)]
        )
        ratios = np.sqrt(
            sq_distances / np.maximum(sq_distances.min(axis=1, keepdims=True), 1e-30)
        )
        for batch in batches:
            vector_ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch["vector"])
            query_idx, vector_idx, distances = _find_nearest(
                queries, vector_ids, vectors, k + 1
            )
            list_ids = graph.assign(vectors[vector_idx], replicas, slack)
            min_ratios = np.where(
                list_ids >= 0, ratios[query_idx[:, None], list_ids], np.inf
            ).min(axis=1)
            columns = [
                query_ids[query_idx],
                vector_ids[vector_idx],
                distances,
                min_ratios,
            ]
            yield pa.record_batch(columns, ["query_id", "id", "distance", "ratio"])

    nearest = index.vectors.mapInArrow(
        find_exact_neighbours, f"{_HIT_SCHEMA}, ratio double"
    )
    ground_truth = _top_k_per_query(nearest.filter("id != query_id"), k)
    min_ratios = [row.ratio for row in ground_truth.select("ratio").collect()]
    return max(
        float(np.quantile(min_ratios or [1.0], recall, method="higher")), 1.0
    ) * (1 + 1e-9)


def search(
    index: VectorIndex,
    queries: DataFrame,
    ratio: float,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_size: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``id`` and ``distance``.

    ``ratio`` controls which lists are probed; see ``tune_pruning_ratio``. Distances are exact, in
    double precision. Ranks start at 1, ties go to the smaller id, and a query's own id is excluded.
    A query gets fewer than ``k`` results only if the index has no more. Invalid queries produce no
    rows, and duplicate query rows are answered once.
    """
    if index.graph is None:
        return _top_k_per_query(
            queries.sparkSession.createDataFrame([], _HIT_SCHEMA), k
        )
    spark = queries.sparkSession
    sizes = index.sizes
    starts = offsets(index.sizes)
    graph = index.graph
    min_postings = (k + 1) * index.replicas

    def plan_probes(query: np.ndarray) -> list[tuple[int, list[int]]]:
        list_ids = graph.search(query, ratio, sizes, min_postings)
        spans = np.c_[
            list_ids,
            starts[list_ids] // cell_size,
            (starts[list_ids + 1] - 1) // cell_size,
        ]
        lists_by_cell: dict[int, list[int]] = {}
        for list_id, first_cell, last_cell in spans.tolist():
            for cell in range(first_cell, last_cell + 1):
                lists_by_cell.setdefault(cell, []).append(list_id)
        return list(lists_by_cell.items())

    @arrow_udf("array<struct<cell long, lists array<int>>>")
    def route_queries(batch: pa.Array) -> pa.Array:
        probe_type = pa.struct({"cell": pa.int64(), "lists": pa.list_(pa.int32())})
        return pa.array(map(plan_probes, _to_matrix(batch)), pa.list_(probe_type))

    # Safe to broadcast: the layout has one row per list, and the sample size bounds the list count.
    layout = pa.table(
        {"list": np.arange(len(sizes)), "start": starts[:-1], "size": sizes}
    )
    cell_postings = index.postings.join(
        broadcast(spark.createDataFrame(layout)), "list"
    ).selectExpr(
        f"(start + pmod(xxhash64(id), size)) div {cell_size} AS cell",
        "array(list) AS lists",
        *index.vectors.columns,
        "false AS asks",
    )
    dimension = graph.centroids.shape[1]
    distinct_queries, duplicate_queries = _deduplicate_vectors(
        _select_valid_vectors(queries, id_column, vector_column).filter(
            size("vector") == dimension
        )
    )
    cell_queries = distinct_queries.select(
        inline_outer(route_queries("vector")), "*", lit(True).alias("asks")
    )
    cells = (
        cell_postings.union(cell_queries)
        .repartition("cell")
        .sortWithinPartitions("cell", "asks")
    )
    # Fetch k + 1 neighbours, since a query's own id may be among them.
    schema = f"{_HIT_SCHEMA}, query_hash long, hash long"
    hits = cells.mapInArrow(partial(_search_cells, k=k + 1), schema)
    expanded_hits = _expand_duplicate_ids(hits, index.copies, duplicate_queries, k + 1)
    return _top_k_per_query(
        expanded_hits.filter("id != query_id").select("query_id", "id", "distance"), k
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return (
        df.select(
            col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
        )
        .filter("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('infinity'))")
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate vectors by 128-bit digest, keeping the smallest id; also return duplicate ids."""
    keyed = vectors.selectExpr(
        "*", "xxhash64(vector) AS hash", "xxhash64(0, vector) AS rehash"
    )
    digest_cols = ["hash", "rehash"]
    digest_stats = keyed.groupBy(*digest_cols).agg(
        expr("min(id) AS first"), expr("count(*) AS n")
    )
    flagged = lookup_join(
        keyed, digest_stats.filter("n > 1").drop("n"), digest_cols, "left"
    )
    representatives = flagged.filter("id = first").dropDuplicates(digest_cols)
    return (
        flagged.filter("first IS NULL")
        .unionByName(representatives)
        .select("id", "hash", "vector"),
        flagged.filter("id != first").selectExpr("first AS id", "hash", "id AS copy"),
    )


def _expand_duplicate_ids(
    results: DataFrame,
    duplicate_vectors: DataFrame,
    duplicate_queries: DataFrame,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` hits, restoring the ids of duplicate vectors and queries."""

    def add_duplicates(
        hits: DataFrame, duplicates: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        top_k = materialize(_top_k_per_query(hits, k, "query_hash").drop("rank"))
        duplicate_hits = split_join(
            duplicates.toDF(*join_keys, "copy"), top_k, join_keys
        )
        return top_k.unionByName(
            duplicate_hits.drop(join_keys[0]).withColumnRenamed("copy", join_keys[0])
        )

    # Ties go to the smaller id, so only a vector's k smallest ids can be in the top k.
    rank = dense_rank().over(Window.partitionBy("id", "hash").orderBy("copy"))
    top_duplicates = (
        duplicate_vectors.withColumn("place", rank)
        .filter(f"place < {k}")
        .drop("place")
        .distinct()
    )
    hits = add_duplicates(results, top_duplicates, ["id", "hash"])
    return add_duplicates(
        hits, duplicate_queries.distinct(), ["query_id", "query_hash"]
    )


def _top_k_per_query(hits: DataFrame, k: int, *extra_keys: str) -> DataFrame:
    """Return the top ``k`` hits per query. Spark pushes a dense rank limit below the shuffle."""
    query_keys = ["query_id", *extra_keys]
    rank = dense_rank().over(Window.partitionBy(*query_keys).orderBy("distance", "id"))
    top_k = hits.select("query_id", rank.alias("rank"), *hits.columns[1:]).filter(
        f"rank <= {k}"
    )
    return top_k.dropDuplicates([*query_keys, "rank"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search one cell at a time, buffering its postings and streaming any number of queries."""

    def split_runs(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        run_keys = 2 * batch["cell"].to_numpy() + batch["asks"].to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise([*run_starts(run_keys), len(run_keys)]):
            yield divmod(run_keys[start], 2), batch[start:stop]

    buffered_cell, postings = None, None
    for (cell, is_query), runs in groupby(
        (run for b in batches for run in split_runs(b)), itemgetter(0)
    ):
        if not is_query:
            buffered_cell, postings = cell, pa.concat_batches(
                [chunk for _, chunk in runs]
            )
        elif cell == buffered_cell:
            yield from (_search_cell(postings, queries, k) for _, queries in runs)


def _search_cell(
    postings: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    ids = postings["id"].to_numpy()
    vectors = _to_matrix(postings["vector"])
    query_vectors = _to_matrix(queries["vector"])
    posting_lists, probed_lists = (
        batch["lists"].flatten().to_numpy() for batch in (postings, queries)
    )
    probe_query_idx = queries["lists"].value_parent_indices().to_numpy()
    hits = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for list_id in np.intersect1d(posting_lists, probed_lists):
        query_rows = probe_query_idx[probed_lists == list_id]
        posting_rows = np.flatnonzero(posting_lists == list_id)
        query_idx, vector_idx, distances = _find_nearest(
            query_vectors[query_rows], ids[posting_rows], vectors[posting_rows], k
        )
        hits.append((query_rows[query_idx], posting_rows[vector_idx], distances))
    query_idx, vector_idx, distances = map(np.concatenate, zip(*hits))
    top_k = _top_k_indices(query_idx, ids[vector_idx], distances, k)
    return pa.record_batch(
        {
            "query_id": queries["id"].take(query_idx[top_k]),
            "id": ids[vector_idx[top_k]],
            "distance": distances[top_k],
            "query_hash": queries["hash"].take(query_idx[top_k]),
            "hash": postings["hash"].take(vector_idx[top_k]),
        }
    )


def _find_nearest(
    queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and distances for each query's ``k`` nearest ``vectors``.

    A matrix product selects all candidates within its rounding error of the k-th distance, and the
    candidates are then reranked by exact distance.
    """
    tolerance = 1e-12 * (
        np.square(queries).sum(axis=1).max() + np.square(vectors).sum(axis=1).max()
    )
    kth, results = min(k, len(ids)) - 1, []
    for query_offset, sq_distances in squared_distances(queries, vectors):
        query_idx, vector_idx = np.nonzero(
            sq_distances <= np.partition(sq_distances, kth)[:, [kth]] + tolerance
        )
        query_idx = query_offset + query_idx
        exact_distances = np.empty(len(query_idx))
        step = max(_VALUES_PER_BLOCK // vectors.shape[1], 1)
        for start in range(0, len(query_idx), step):
            diffs = (
                queries[query_idx[start : start + step]]
                - vectors[vector_idx[start : start + step]]
            )
            exact_distances[start : start + step] = np.sqrt(
                np.square(diffs).sum(axis=1)
            )
        top_k = _top_k_indices(query_idx, ids[vector_idx], exact_distances, k)
        results.append((query_idx[top_k], vector_idx[top_k], exact_distances[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` distinct hits."""
    order = np.lexsort((ids, distances, query_idx))
    boundaries = [run_starts(column[order]) for column in (query_idx, ids, distances)]
    order = order[np.unique(np.concatenate(boundaries))]
    return order[ranks_in_runs(query_idx[order]) < k]
