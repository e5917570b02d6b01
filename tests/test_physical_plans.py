"""Tests for physical plan properties that query results alone would not reveal."""

import re

import pytest

from gaugeway.plans import formats, gateways, ingestion


@pytest.fixture
def explain(spark, awkward_dir, capsys):
    def get_plan(query):
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_subscription_filter_is_pushed_down_to_scan(explain):
    pushdown_pattern = r"PushedFilters: .*StringStartsWith\(topic,sensors/\)"
    assert re.search(pushdown_pattern, explain(ingestion.split_invalid))


def test_filter_on_decoded_fields_does_not_repeat_decoding(explain):
    assert explain(ingestion.split_invalid).count("(?i:timestamp)") == 1


def test_hub_quota_prunes_unused_columns(explain):
    expected_schema = (
        "ReadSchema: struct<seq:bigint,arrived_at:timestamp,gateway_id:bigint>"
    )
    assert expected_schema in explain(gateways.shed_hub_load)


@pytest.mark.parametrize("query", [ingestion.shed_load, gateways.shed_hub_load])
def test_windows_within_quota_avoid_sort_and_shuffle(explain, query):
    plan_tree = explain(query).partition("\n\n")[0]
    within_quota_branch = "\n".join(re.findall(r"^ {3}:.*", plan_tree, re.MULTILINE))
    assert "BroadcastHashJoin" in within_quota_branch
    assert not re.search("Sort|Window| Exchange", within_quota_branch)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.status_report,
        formats.encode_readings,
        formats.encode_protobuf,
        gateways.fan_out,
    ],
)
def test_relay_avoids_python_udfs_non_equi_joins_and_single_partitions(explain, query):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition", explain(query)
    )
