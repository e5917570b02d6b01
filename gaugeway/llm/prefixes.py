"""Split large candidate groups of overlapping but mostly dissimilar sets, keeping similar pairs.

This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Under any fixed token ordering, two similar sets share a prefix token. With rare tokens
first, a set with enough unique tokens has only those in its prefix and yields no candidate pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.llm.batches import offsets
from gaugeway.llm.linking import assign_blocks
from gaugeway.operators.components import connected_components
from gaugeway.operators.skew import split_join
from gaugeway.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_ANCHORS = 64


def prefix_components(candidate_groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return connected components (``node``, ``root``) covering all pairs that meet ``threshold``.

    ``candidate_groups`` follows the output schema of ``plan_candidate_groups``, with a ``payload``
    of sorted 64-bit hashes. Token frequencies are counted over each group's anchors and only affect
    how finely the group is split.
    """

    def build_block_prefixes(block: pa.Table) -> pa.Table:
        return _build_prefixes(block, threshold)

    prefixes = materialize(
        assign_blocks(candidate_groups, _ANCHORS)
        .select("tile", "group", "id", "leads", "at_home", "payload")
        .groupBy("tile")
        .applyInArrow(build_block_prefixes, "token long, id long, indexed boolean")
    )
    min_ids = (
        prefixes.filter("indexed").groupBy("token").agg(F.min("id").alias("first"))
    )
    return connected_components(
        split_join(prefixes, min_ids, ["token"]).select("id", "first")
    )


def _build_prefixes(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the prefix tokens of the sets owned by this block (``at_home``).

    The first token that two similar sets share is in the prefix of the larger set, and in the
    shorter, ``indexed`` part of the prefix of the smaller set.
    """
    sets = [np.frombuffer(payload, "<i8") for payload in block["payload"].to_pylist()]
    sizes = np.array(list(map(len, sets)))
    tokens = np.concatenate(sets)
    row_indices = np.repeat(np.arange(len(sets)), sizes)
    vocab, counts = np.unique(
        tokens[block["leads"].to_numpy()[row_indices]], return_counts=True
    )
    vocab_indices = pc.index_in(tokens, pa.array(vocab)).fill_null(-1).to_numpy()
    # The sort is stable, so tokens with equal frequency stay in hash order.
    rarest_first = tokens[
        np.lexsort((np.append(counts, 0)[vocab_indices], row_indices))
    ]
    positions = np.arange(len(tokens)) - offsets(sizes)[row_indices]

    def in_prefix(min_overlap_ratio: Fraction) -> np.ndarray:
        max_positions = [
            size - math.ceil(min_overlap_ratio * size) for size in sizes.tolist()
        ]
        return positions <= np.take(max_positions, row_indices)

    mask = in_prefix(threshold) & block["at_home"].to_numpy()[row_indices]
    return pa.table(
        {
            "token": rarest_first[mask] ^ block["group"].to_numpy()[row_indices[mask]],
            "id": block["id"].take(row_indices[mask]),
            "indexed": in_prefix(2 * threshold / (1 + threshold))[mask],
        }
    )
