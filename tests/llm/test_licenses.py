import hashlib
import re
import textwrap

import pyarrow as pa
import pytest

from gaugeway.llm import queries
from gaugeway.llm.license_catalog import known_licenses, read_licenses
from gaugeway.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support.tables import load, collect_sorted_tuples


@pytest.fixture(scope="module")
def full_texts(spark):
    untitled_df = known_licenses(spark).filter("startswith(text, '\\n')")
    return dict(collect_sorted_tuples(untitled_df))


def scan_texts(spark, texts, *columns):
    result_df = scan_licenses(documents(spark, texts), known_licenses(spark))
    return [row[1:] for row in collect_sorted_tuples(result_df, "doc_id", *columns)]


def test_digest_is_sha256_of_normalized_text(spark):
    text = "© 2020 Somebody\n 1. The Sub-Licence, R&D;\ncopyright\nOwner: https://x É"
    digest = hashlib.sha256(
        "thesublicenseranddcopyrightholderhttpxé".encode()
    ).hexdigest()
    assert scan_texts(spark, [text], "digest") == [(digest,)]


def test_matches_licenses_regardless_of_formatting(spark, full_texts):
    # The copyright holders are fictional test data.
    formatters = [
        str.upper,
        lambda text: f"Copyright (c) 2019-2024 A. Nobody\nAll rights reserved.\n{text}",
        lambda text: f"/* Copyright 2001 X\r\n{textwrap.indent(textwrap.fill(text, 33), ' * ')} */",
        lambda text: text.replace("icense", "icence").replace("HOLDER", "OWNER"),
        lambda text: text.replace('"', "”").replace("https:", "http:"),
    ]
    texts = [
        formatter(text) for text in full_texts.values() for formatter in formatters
    ]
    assert len(full_texts) >= 6
    assert scan_texts(spark, texts, "license") == [
        (name,) for name in full_texts for _ in formatters
    ]


def test_license_directory_extends_catalog(spark, full_texts, tmp_path):
    # These licenses are fictional test data.
    (tmp_path / "Tea-1.0+.txt").write_text(
        "Copyright <year> <owner>\n\n1. Use it.\n2. Bring tea."
    )
    (tmp_path / "Own terms").write_text("Ask first.")
    catalog_df = known_licenses(spark).union(read_licenses(spark, str(tmp_path)))
    docs = documents(
        spark, ["© 2024 Nobody\nUse it; bring tea!", "ASK FIRST", full_texts["MIT"]]
    )
    actual = collect_sorted_tuples(scan_licenses(docs, catalog_df), "doc_id", "license")
    assert actual == [(0, "Tea-1.0+"), (1, "Own terms"), (2, "MIT")]


def test_modified_license_text_does_not_match(spark, full_texts):
    mit = full_texts["MIT"]
    texts = [
        mit.replace("is hereby", "is not hereby"),
        f"{mit} No resale.",
        mit[: len(mit) // 2],
    ]
    assert scan_texts(spark, texts, "license", "notices") == [(None, [])] * 3


def test_detects_notices_anywhere_in_long_text(spark):
    lines = [
        "// SPDX-License-Identifier: MIT",
        random_text(200_000),
        "Licensed under CC BY-NC 4.0.",
    ]
    texts = ["\n".join(lines * 2), "It was never released under the MIT License."]
    assert scan_texts(spark, texts, "notices") == [(["CC-BY-NC-4.0", "MIT"],), ([],)]


def test_texts_without_content_have_no_digest(spark):
    texts = [None, "", "\n--\n", "Copyright 2024 Nobody"]
    assert (
        scan_texts(spark, texts, "digest", "license", "notices")
        == [(None, None, [])] * 4
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_handles_ties_duplicate_rows_and_column_collisions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("gaugeway.operators.skew.MAX_BROADCAST_BYTES", broadcast_limit)
    catalog_rows = [
        ("B", "Free!"),
        ("A", "free"),
        ("C", None),
        ("D", ""),
        (None, "free"),
    ]
    catalog_df = table(
        spark, {"license": pa.string(), "text": pa.string()}, catalog_rows
    )
    docs = documents(spark, ["FREE", "FREE", "", "free"], [1, 1, 2, None])
    result_df = scan_licenses(
        with_clashing_columns(docs, "license", "probe", "pos"), catalog_df
    )
    assert collect_sorted_tuples(result_df, "doc_id", "license") == [
        (None, "A"),
        (1, "A"),
        (2, None),
    ]


def test_empty_tables(spark):
    assert scan_texts(spark, [], "license") == []
    result_df = scan_licenses(
        documents(spark, ["free"]), known_licenses(spark).limit(0)
    )
    assert collect_sorted_tuples(result_df, "license", "notices") == [(None, [])]


def test_detects_sample_notices_without_python_udfs(spark, sample_dir):
    result_df = queries.document_licenses(spark, sample_dir)
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
    notice_pattern = re.compile(
        "licensed under|released under|rights reserved", re.IGNORECASE
    )
    docs = load(sample_dir, "documents")
    expected = sorted(
        (row["doc_id"], bool(notice_pattern.search(row["text"]))) for row in docs
    )
    assert (
        collect_sorted_tuples(result_df.selectExpr("doc_id", "size(notices) > 0"))
        == expected
    )
