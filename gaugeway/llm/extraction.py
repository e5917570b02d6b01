"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Each block is described by its ancestors' tags, its text, and its place among the page's other text.
The field labels all blocks of a page together, so a short line amid paragraphs stays, and a long
one amid menus goes. A labelled page has ``html`` and its ``main_text``, one block on each line.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, xxhash64

from gaugeway.llm.batches import limit_arrow_batch_size, slice_by_bytes, to_strings
from gaugeway.llm.columns import bounded_sample
from gaugeway.llm.crf import ChainModel, fit_crf
from gaugeway.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    Block,
    parse_leaf_blocks,
)
from gaugeway.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHAIN_BLOCKS = 64


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Labelled pages made from those whose markup names their article, where nobody has labels.

    The main text is what lies in ``article``, ``main`` or a like-named element, but not in what is
    marked as a menu, advert, comment or the like. Pages without such text are left out.
    """

    @arrow_udf("string")
    def marked_text(pages: pa.Array) -> pa.Array:
        marked = (
            [b.text for b in page if b.element.zone == ARTICLE]
            for page in _parse_pages(pages)
        )
        return pa.array(map("\n".join, marked), pa.string())

    # Declared so, the function is not run a second time for the filter.
    main_text = marked_text.asNondeterministic()(html).alias("main_text")
    return pages.select(col(html).alias("html"), main_text).filter("main_text != ''")


def fit_extractor(
    labelled: DataFrame, max_chains: int = 2000, penalty: float = 0.3
) -> ChainModel:
    """Train on a uniform sample of ``max_chains`` runs of at most ``CHAIN_BLOCKS`` blocks each.

    A block is main text if it equals a line of its page's ``main_text``. Rows in which either
    column is null are ignored. A model that saw no block finds no main text.
    """

    @arrow_udf("array<struct<features array<string>, labels array<boolean>>>")
    def chains(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        found = map(_labelled_chains, _parse_pages(pages), to_strings(main_texts))
        chain = pa.struct(
            {"features": pa.list_(pa.string()), "labels": pa.list_(pa.bool_())}
        )
        return pa.array(found, pa.list_(chain))

    examples = labelled.dropna(subset=["html", "main_text"]).select(
        xxhash64("html").alias("page"),
        inline(chains.asNondeterministic()("html", "main_text")),
    )
    sample = bounded_sample(
        examples, max_chains, "page", "features", "labels"
    ).collect()
    return fit_crf(
        [(list(map(str.split, row.features)), row.labels) for row in sample], penalty
    )


def extract_main_text(
    pages: DataFrame, model: ChainModel, html: str = "html", separator: str = "\n"
) -> DataFrame:
    """Add ``text``: the blocks that ``model`` takes for main text, in order, with ``separator``.

    Character references are decoded, and white space within a block becomes one blank. The text is
    empty for a page that is null, empty or all boilerplate. Broken markup is read as far as it
    makes sense. Pages of any length or depth are read whole, each alone and without a shuffle.
    """

    def main_text(blocks: list[Block]) -> str:
        labels = model.decode(block_features(blocks))
        return separator.join(block.text for block, main in zip(blocks, labels) if main)

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(main_text, _parse_pages(pages)), pa.string())

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("text", extract(html))


def block_features(blocks: list[Block]) -> list[list[str]]:
    """The names of the features of each block of a page.

    Text features have one weight where markup has named the block's zone and another where it has
    not, since they must decide alone there.
    """
    prose, siblings = Counter(), Counter()
    for text, link_share, element in blocks:
        siblings[element.outer_box] += 1
        prose[element.outer_box] += (
            len(text) * (1 - link_share) * (element.zone != FURNITURE)
        )
    most = max(prose.values(), default=0) or 1
    headed = {
        block.element.outer_box for block in blocks if block.element.block_tag == "h1"
    }

    features = []
    for position, (text, link_share, element) in enumerate(blocks):
        box = element.outer_box
        scope = "bare" if element.zone == UNMARKED else "marked"
        features.append(
            [
                f"zone={element.zone}",
                *(f"in={tag}" for tag in sorted(element.ancestors)),
                f"{scope}:words={min(text.count(' ').bit_length(), 7)}",
                f"{scope}:links={int(link_share * 3.9)}",
                f"{scope}:sentence={text[-1] in '.!?。'}",
                f"{scope}:copyright={'©' in text}",
                f"{scope}:loose={element.block_tag in ('body', 'div', 'td')}",
                f"{scope}:box_prose={int(prose[box] / most * 4)}",
                f"{scope}:box_blocks={min(siblings[box].bit_length(), 4)}",
                f"{scope}:box_headed={box in headed if headed else None}",
                f"{scope}:edge={position in (0, len(blocks) - 1)}",
            ]
        )
    return features


def _parse_pages(pages: pa.Array) -> Iterator[list[Block]]:
    return (
        parse_leaf_blocks(html)
        for part in slice_by_bytes(pages, 1 << 20)
        for html in to_strings(part)
    )


def _labelled_chains(
    blocks: list[Block], main_text: str
) -> list[tuple[list[str], list[bool]]]:
    wanted = {" ".join(line.split()) for line in main_text.split("\n")}
    features = list(map(" ".join, block_features(blocks)))
    labels = [block.text in wanted for block in blocks]
    starts = range(0, len(blocks), CHAIN_BLOCKS)
    return [
        (features[i : i + CHAIN_BLOCKS], labels[i : i + CHAIN_BLOCKS]) for i in starts
    ]
