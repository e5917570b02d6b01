"""Connect similar members within groups of any size, without enumerating all pairs.

Each group is partitioned into blocks that fit in a task, and each block is searched breadth-first,
so members that are already connected are never compared. A few anchors are replicated to every
block of a large group. Through them, most of a duplicate cluster gets one label after a single
linear pass. Only the outliers, the members outside that dominant component, are then compared with
the other blocks, one tile per pair of blocks. No connectivity is lost, and the cost scales with the
group size times the number of outliers. Callers may supply a fallback for groups with many outliers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from gaugeway.operators.skew import lookup_join, split_join
from gaugeway.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 8 << 20
_ANCHORS = 16
_MAX_OUTER_BLOCKS = 8
# A priority from 0 to 1 that depends only on the id. Groups with mostly the same members therefore
# choose the same anchors and roots, and produce the same edges.
_PRIORITY_SQL = f"shiftrightunsigned(xxhash64(id, 'precedence'), 11) / {1 << 53}"
_LABELLED_SCHEMA = (
    "group long, id long, label long, root long, blocks long, payload binary"
)
_LABELLED_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["group", "id", "label", "root", "blocks"], pa.int64())
    | {"payload": pa.binary()}
)

Matcher = Callable[[int, np.ndarray], np.ndarray]
"""Takes a member's index and candidate indices within a tile; returns a boolean mask of matches."""


def plan_candidate_groups(members: DataFrame, block_size: int) -> DataFrame:
    """Drop single-member groups and compute the number of blocks for each remaining group.

    ``members`` has ``group``, ``id`` and the payload size in ``bytes``. The result has ``group``,
    ``id``, and the group's ``size`` and number of ``blocks``.
    """
    num_blocks_sql = (
        f"ceil(greatest(count(*) / {block_size}, sum(bytes) / {BLOCK_BYTES}))"
    )
    group_stats = members.groupBy("group").agg(
        expr("count(*) AS size"), expr(f"least({num_blocks_sql}, count(*)) AS blocks")
    )
    return split_join(
        members.select("group", "id"), group_stats.filter("size > 1"), ["group"]
    )


def assign_blocks(members: DataFrame, num_anchors: int) -> DataFrame:
    """Hash each member from ``plan_candidate_groups`` to a block, keyed by ``tile``.

    About ``num_anchors`` members per group, flagged by ``leads``, are replicated to all its other
    blocks. ``at_home`` flags the row in a member's primary block.
    """
    primary_block_sql = "pmod(xxhash64(id), blocks)"
    is_anchor_sql = f"{_PRIORITY_SQL} * size < least({num_anchors}, size / blocks)"
    return members.selectExpr(
        "*",
        f"{is_anchor_sql} AS leads",
        f"explode(if({is_anchor_sql}, sequence(0, blocks - 1), array({primary_block_sql}))) AS block",
    ).selectExpr(
        "*", "xxhash64(group, block) AS tile", f"block = {primary_block_sql} AS at_home"
    )


def find_spanning_edges(
    members: DataFrame,
    matcher: Callable[[Sequence[bytes]], Matcher],
    fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return id pairs with the same connected components as all similar pairs within the groups.

    ``members`` is the output of ``plan_candidate_groups`` plus a binary ``payload``, and ``matcher``
    builds a ``Matcher`` from the payloads of one tile. If given, ``fallback`` finds the cross-block
    edges for groups with many outliers. It receives their members, each with its own ``label`` and
    the dominant component's label in ``bulk``.
    """
    blocks = assign_blocks(members, _ANCHORS).selectExpr(
        "*", "id AS label", "blocks > 1 AND at_home AS goes_on"
    )
    block_roots = materialize(_search_tiles(blocks, matcher))
    multi_block = (
        block_roots.filter("payload IS NOT NULL")
        .drop("label")
        .withColumnRenamed("root", "label")
    )
    dominant_components = materialize(_find_dominant_components(multi_block))
    unresolved = lookup_join(multi_block, dominant_components, ["group"])
    use_fallback = lit(fallback is not None) & (col("outer_blocks") > _MAX_OUTER_BLOCKS)
    cross_block_roots = _search_tiles(
        _build_outlier_tiles(unresolved.filter(~use_fallback)), matcher
    )
    edges = (
        block_roots.unionByName(cross_block_roots)
        .filter("label != root")
        .select("label", "root")
    )
    if dominant_components.filter(use_fallback).isEmpty():
        return edges
    return edges.union(fallback(unresolved.filter(use_fallback)))


def _find_dominant_components(members: DataFrame) -> DataFrame:
    """Return the size, dominant label (``bulk``) and outlier block count of groups with outliers."""
    label_counts = members.groupBy("group", "blocks", "label").count()
    dominant_components = label_counts.groupBy("group").agg(
        expr("sum(count) AS size"),
        expr("max(struct(count, label)).label AS bulk"),
        expr("ceil((1 - max(count) / sum(count)) * max(blocks)) AS outer_blocks"),
    )
    return dominant_components.filter("outer_blocks > 0")


def _build_outlier_tiles(members: DataFrame) -> DataFrame:
    """Pair each outlier block with every other block in its group, one tile per pair."""
    # Outlier blocks are numbered first, followed by the dominant component's blocks.
    dominant_sql = "pmod(xxhash64(id), blocks)"
    outlier_sql = "pmod(xxhash64(id), outer_blocks)"
    own_block_sql = f"if(label = bulk, outer_blocks + {dominant_sql}, {outlier_sql})"
    other_blocks_sql = "sequence(0, outer_blocks - 1 + if(label = bulk, 0, blocks))"
    return (
        members.selectExpr(
            "*", f"{own_block_sql} AS own", f"explode({other_blocks_sql}) AS other"
        )
        .filter("own != other")
        .selectExpr(
            "*",
            "xxhash64(group, least(own, other), greatest(own, other)) AS tile",
            "label = bulk AS leads",
            "false AS goes_on",
        )
    )


def _search_tiles(
    tiles: DataFrame, matcher: Callable[[Sequence[bytes]], Matcher]
) -> DataFrame:
    """Assign each member the ``root`` label of its connected component within the tile.

    Members flagged by ``leads`` are preferred as roots. A member is returned if its label changes
    or ``goes_on`` flags it for another pass. The payload is included only in the latter case.
    """
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", desc("leads"), expr(_PRIORITY_SQL))
        .select("tile", "group", "id", "label", "blocks", "goes_on", "payload")
        .mapInArrow(partial(_search_partition, matcher=matcher), _LABELLED_SCHEMA)
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], matcher: Callable[[Sequence[bytes]], Matcher]
) -> Iterator[pa.RecordBatch]:
    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*rows))), schema=_LABELLED_ARROW_SCHEMA
        )

    def to_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )

    buffer, buffered_bytes = [], 0
    for _, tile_rows in groupby(
        (row for batch in batches for row in to_rows(batch)), itemgetter(0)
    ):
        _, groups, ids, labels, blocks, needs_next_pass, payloads = zip(
            *dict.fromkeys(tile_rows)
        )
        roots = _find_root_labels(labels, matcher(payloads))
        for i, root in enumerate(roots):
            if needs_next_pass[i] or root != labels[i]:
                payload = payloads[i] if needs_next_pass[i] else None
                buffer.append((groups[i], ids[i], labels[i], root, blocks[i], payload))
                buffered_bytes += len(payloads[i])
        if buffered_bytes > BLOCK_BYTES:
            yield to_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield to_batch(buffer)


def _find_root_labels(labels: Sequence[int], match_fn: Matcher) -> list[int]:
    """Return the first label in each member's connected component, using breadth-first search."""
    roots = list(labels)
    label_array = np.array(labels)
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        is_connected = label_array[unvisited] == root
        queue = unvisited[is_connected].tolist()
        unvisited = unvisited[~is_connected]
        for member in queue:
            roots[member] = root
            if len(unvisited):
                is_connected = match_fn(member, unvisited)
                queue += unvisited[is_connected].tolist()
                unvisited = unvisited[~is_connected]
    return roots
