"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
takes a logarithmic number of iterations in practice, even on long chains, and never adds edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gaugeway.operators.skew import split_join
from gaugeway.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SMALL_GRAPH_EDGES = 1_000_000

_Sizing = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Root nodes are excluded from the result.
    """
    distinct_edges = edges.toDF("a", "b").filter("a != b").distinct()
    links = materialize(
        distinct_edges.mapInArrow(_local_stars, "node bigint, peer bigint")
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    is_small = links.count() < _SMALL_GRAPH_EDGES

    def maybe_coalesce(df: DataFrame) -> DataFrame:
        """Coalesce small graphs, where task startup dominates an iteration's dozen stages."""
        return df.coalesce(parallelism) if is_small else df

    while not _all_stars(maybe_coalesce(links), maybe_coalesce):
        links = materialize(
            _small_star(
                _large_star(maybe_coalesce(links), maybe_coalesce), maybe_coalesce
            )
        )
    return links.withColumnRenamed("peer", "root")


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each Arrow batch's components into stars with union-find, to save iterations."""
    for batch in batches:
        parents: dict[int, int] = {}
        for edge in zip(*batch.to_pydict().values()):
            smaller, larger = sorted(_find_root(parents, endpoint) for endpoint in edge)
            if smaller != larger:
                parents[larger] = smaller
        nodes = list(parents)
        yield pa.record_batch(
            {"node": nodes, "peer": [_find_root(parents, node) for node in nodes]}
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _large_star(links: DataFrame, maybe_coalesce: _Sizing) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Every edge points from a ``node`` to a smaller ``peer``, so none needs to be reversed.
    """
    min_peers = maybe_coalesce(links.groupBy("node").agg(F.min("peer"))).toDF(
        "peer", "smallest"
    )
    joined = maybe_coalesce(split_join(links, min_peers, ["peer"], "left"))
    return maybe_coalesce(
        joined.selectExpr("node", "coalesce(smallest, peer) AS peer").distinct()
    )


def _small_star(links: DataFrame, maybe_coalesce: _Sizing) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_peers = maybe_coalesce(links.groupBy("node").agg(expr("min(peer) AS smallest")))
    relink_exprs = ["if(peer = smallest, node, peer) AS node", "smallest AS peer"]
    return maybe_coalesce(
        maybe_coalesce(split_join(links, min_peers, ["node"]))
        .selectExpr(*relink_exprs)
        .distinct()
    )


def _all_stars(links: DataFrame, maybe_coalesce: _Sizing) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    not_converged = expr("min(peer) < node AND count(*) > 1 AS unsettled")
    bidirectional = links.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")
    return (
        maybe_coalesce(bidirectional.groupBy("node").agg(not_converged))
        .filter("unsettled")
        .isEmpty()
    )
