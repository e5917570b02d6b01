import random

import pyarrow as pa
import pytest

from gaugeway.llm import bloom_cascade, queries
from gaugeway.llm.urls import apply_url_rules
from tests.llm.corpus import (
    get_executed_plan,
    run_reference_sql,
    table,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, rows, collect_sorted_tuples


def run_url_rules(spark, urls, rules=queries.URL_RULES, **options):
    pages_df = table(
        spark, {"page_id": pa.int64(), "url": pa.string()}, list(enumerate(urls))
    )
    rules_df = table(
        spark, dict.fromkeys(["verdict", "host", "path"], pa.string()), rules
    )
    return apply_url_rules(
        with_clashing_columns(pages_df, "host", "rule", "name"), rules_df, **options
    )


def outcomes(df, *columns):
    return [row[1:] for row in collect_sorted_tuples(df, "page_id", *columns)]


def test_bloom_cascade_is_compact_and_exact_over_key_universe(spark):
    universe_df = spark.range(200_000).selectExpr("string(id) AS name")
    members_df = universe_df.filter("name % 40 = 0").union(
        spark.sql("VALUES ('outside'), (NULL), ('0')")
    )
    cascade = bloom_cascade.build_cascade(members_df, universe_df)
    is_member = cascade.contains(pa.array([*map(str, range(200_000)), "outside"]))
    assert is_member.tolist() == [n % 40 == 0 for n in range(200_001)]
    assert len(cascade.levels) > 3
    assert cascade.size_bytes < 3 * 5000


def test_bloom_cascade_rejects_level_exceeding_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_LEVEL_BYTES", 8)
    keys_df = spark.range(100).selectExpr("string(id)")
    with pytest.raises(ValueError, match="100 keys"):
        bloom_cascade.build_cascade(keys_df, keys_df)


def test_parses_urls_and_matches_rules_without_join_or_shuffle(spark):
    cases = {
        "https://M.Example.NET/en/a?x#y": (
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.org/fr/http://a.net/": (
            "É.org",
            "/fr/http://a.net/",
            "org/fr/",
            "allow",
        ),
        f"://{'a.' * 99_999}net/": (f"{'a.' * 99_999}net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_rules(spark, list(cases) * 2)
    assert (
        outcomes(result_df, "host", "path", "rule", "verdict")
        == list(cases.values()) * 2
    )
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_rule_lookup_matches_brute_force_scan(spark):
    rng = random.Random(4)

    def generate_host_path():
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.sample("xyz/", 3)))[: rng.randint(0, 4)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path()) for _ in range(300)
    ]
    host_paths = [generate_host_path() for _ in range(3000)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0]),
            default=None,
        )
        expected.append(
            (best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (None, "block")
        )
    result_df = run_url_rules(
        spark,
        [f"http://{host}{path}" for host, path in host_paths],
        rules,
        default="block",
    )
    assert outcomes(result_df, "rule", "verdict") == expected


def test_empty_tables(spark):
    assert run_url_rules(spark, []).isEmpty()
    assert outcomes(run_url_rules(spark, ["http://a.net/"], []), "rule", "verdict") == [
        (None, "allow")
    ]


@pytest.mark.parametrize(
    "rule", [(None, "a", "/"), ("block", None, "/"), ("block", "a", "b")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        run_url_rules(spark, [], [rule])


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    actual = rows(queries.url_verdicts(spark, sample_dir))
    assert_same_rows(actual, run_reference_sql(sample_dir, "url_verdicts"))
