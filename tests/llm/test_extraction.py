import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from gaugeway.llm.crf import ChainModel, fit_crf
from gaugeway.llm.extraction import extract_main_text, fit_extractor, label_by_markup
from gaugeway.llm.html_blocks import parse_leaf_blocks
from tests.llm.corpus import (
    get_executed_plan,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.tables import collect_sorted_tuples, values


def make_synthetic_page(seed, semantic):
    """Return a random page's HTML and main text. Sections are plain divs unless ``semantic``."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return random_text(rng.randint(min_words, max_words), rng.random())

    def wrap(tag, content, probability=1.0):
        tag = tag if semantic else "div"
        return f"<{tag}>{content}</{tag.split()[0]}>" * (rng.random() < probability)

    def make_links():
        return "".join(
            f"<li><a href=/>{make_text(1, 5)}</a>" for _ in range(rng.randint(2, 6))
        )

    lines = [
        make_text(3, 8),
        *(f"{make_text(2, 90)}." for _ in range(rng.randint(3, 9))),
    ]
    article = f"<h1>{lines[0]}</h1>" + "".join(
        f"<p>{line}</p>" + wrap("div class=ad", make_text(3, 12), 0.2)
        for line in lines[1:]
    )
    comments = "".join(f"<div><p>{make_text(5, 50)}.</p></div>" for _ in range(3))
    sections = [
        wrap("nav", make_links()),
        wrap("article", article),
        wrap("aside", make_links(), 0.5),
    ]
    sections += [
        wrap("div id=readerComments", comments, 0.5),
        wrap("footer", f"&copy; {make_text(2, 9)}"),
    ]
    return f"<html><body>{''.join(sections)}", "\n".join(lines)


def pages(spark, labelled_pages):
    fields = {"page_id": pa.int64(), "html": pa.string(), "main_text": pa.string()}
    return table(spark, fields, [(n, *page) for n, page in enumerate(labelled_pages)])


def extract_texts(spark, model, htmls):
    result_df = extract_main_text(pages(spark, [(html, None) for html in htmls]), model)
    return [text for _, text in collect_sorted_tuples(result_df, "page_id", "text")]


def score(model, chain, labels):
    emission_score = sum(
        model.weights[name]
        for features, y in zip(chain, labels)
        if y
        for name in features
    )
    return emission_score + sum(model.transitions[a][b] for a, b in pairwise(labels))


@pytest.fixture(scope="module")
def model(spark):
    labelled_pages = [make_synthetic_page(n, n % 2) for n in range(200)] + [
        (None, "a"),
        ("<p>a", None),
    ]
    return fit_extractor(pages(spark, labelled_pages))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e<p>&lt;f&gt; &#233;&amp;amp;",
            ["a bc d e", "<f> é&amp;"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<div>a<div>b</div>c</div></div></span>d", ["a", "b", "c", "d"]),
        ("<p hidden>a<p style='display: none'>b<p>c<svg><g>d</g></svg>e", ["ce"]),
        (
            "<a title='>'>a</a><![odd[b]]> 1 < 2 &#" + "9" * 5000 + ";",
            ["a 1 < 2 \ufffd"],
        ),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_parses_html_into_leaf_blocks(html, blocks):
    assert [block.text for block in parse_leaf_blocks(html)] == blocks


def test_form_wrapping_entire_page_is_not_boilerplate():
    blocks = parse_leaf_blocks(
        f"<form><nav>home</nav><article><h1>Title</h1><p>{random_text(20)}</form>"
    )
    assert [block.element.zone for block in blocks] == [
        "furniture",
        "article",
        "article",
    ]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    for length in [0, *range(1, 9)] * 10:
        weights = dict(zip("abcd", rng.normal(size=4).tolist()))
        crf = ChainModel(weights, rng.normal(size=(2, 2)).tolist())
        chain = [rng.choice(list("abcd"), 2) for _ in range(length)]
        expected = max(
            product([False, True], repeat=length),
            key=lambda path: score(crf, chain, path),
        )
        assert crf.decode(chain) == list(expected)


def test_fit_crf_minimizes_regularized_negative_log_likelihood():
    rng = random.Random(2)
    chains = [
        [rng.sample("abc", 2) for _ in range(rng.randint(1, 5))] for _ in range(40)
    ]
    examples = [
        (chain, [rng.random() < 0.2 + 0.6 * ("a" in f) for f in chain])
        for chain in chains
    ]

    def loss(params):
        crf = ChainModel(dict(zip("abc", params)), params[3:].reshape(2, 2).tolist())
        total = 0
        for chain, labels in examples:
            scores = [
                score(crf, chain, path) for path in product([0, 1], repeat=len(chain))
            ]
            total += np.logaddexp.reduce(scores) - score(crf, chain, labels)
        return total + params @ params / 2

    fitted_crf = fit_crf(examples, penalty=1.0)
    optimum = np.append(list(fitted_crf.weights.values()), fitted_crf.transitions)
    assert all(
        loss(optimum) < loss(optimum + step)
        for step in [*np.eye(7) / 20, *np.eye(7) / -20]
    )


@pytest.mark.parametrize(("semantic", "least"), [(True, 100), (False, 95)])
def test_exact_match_accuracy_on_held_out_pages(spark, model, semantic, least):
    htmls, expected = zip(
        *(make_synthetic_page(n, semantic) for n in range(1000, 1100))
    )
    assert (
        sum(a == b for a, b in zip(extract_texts(spark, model, htmls), expected))
        >= least
    )


def test_label_by_markup_labels_only_pages_with_semantic_html(spark):
    labelled_pages = [make_synthetic_page(n, semantic=n < 20) for n in range(30)] + [
        (None, None)
    ]
    assert collect_sorted_tuples(
        label_by_markup(pages(spark, labelled_pages))
    ) == sorted(labelled_pages[:20])


def test_handles_empty_duplicate_and_very_long_pages(spark, model):
    lines = [f"{random_text(12, n)}." for n in range(20_000)]
    long_html = "<nav><a>home</a></nav><article><p>" + "<p>".join(lines)
    actual = extract_texts(
        spark,
        model,
        [None, "", "<html>", "<nav><a>home</a></nav>", long_html, long_html],
    )
    assert actual == [""] * 4 + ["\n".join(lines)] * 2


def test_extraction_preserves_colliding_columns_without_shuffle(spark, model):
    input_df = with_clashing_columns(
        pages(spark, [make_synthetic_page(1, True)]), "text"
    )
    result_df = extract_main_text(input_df, model)
    assert result_df.columns == input_df.columns
    assert values(result_df, "text") == values(input_df, "main_text")
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_tables(spark, model):
    assert extract_texts(spark, model, []) == []
    assert extract_texts(spark, fit_extractor(pages(spark, [])), ["<article>a"]) == [""]
