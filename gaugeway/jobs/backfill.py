"""Run the full relay as a single batch job over a stored message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gaugeway.functions.topics import topic_matches
from gaugeway.operators.decode import receive_messages, split_invalid
from gaugeway.operators.delivery import (
    count_receivers,
    fan_out_requests,
    plan_deliveries,
    route_to_gateways,
)
from gaugeway.operators.encode import encode_frames
from gaugeway.operators.quota import shed_hub_load, shed_load
from gaugeway.operators.sessions import subscriber_sessions
from gaugeway.session import materialize, spread, run_concurrently
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import (
    read_validated_input,
    read_messages,
    require_locations,
)
from gaugeway.sources.outputs import feeds_table, quarantine_table, write_feeds
from gaugeway.sources.schemas import READING_SCHEMA
from gaugeway.sources.versioned import VersionedTable


def message_outcomes_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "seq bigint, ingestor_id bigint, outcome string, deliveries bigint"
    return VersionedTable(spark, f"{output}/outcomes", schema)


def backfill_relay(
    spark: SparkSession,
    *,
    messages: str,
    ingestors: str,
    actions: str,
    output: str,
    settings: RelaySettings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild subscriber feeds from a message log and record the outcome of every message.

    The feeds match those of the streaming relay. An outcome is off_topic, rejected, dropped,
    unrouted, hub_dropped, unheard or delivered. A rerun overwrites feeds, outcomes and quarantine.
    """
    require_locations(
        messages=messages, ingestors=ingestors, actions=actions, output=output
    )
    messages_df = read_messages(spark, messages)
    ingestors_df = read_validated_input(spark, ingestors, "ingestors")
    actions_df = read_validated_input(spark, actions, "subscriber_actions")
    sessions = subscriber_sessions(actions_df, settings.heartbeat_seconds)

    valid, rejected = split_invalid(
        materialize(receive_messages(spread(messages_df, "seq"), settings))
    )
    with_admission = shed_load(valid.drop("topic"), ingestors_df, settings)
    ingested = materialize(route_to_gateways(with_admission, ingestors_df))
    is_routed = expr("admitted AND gateway_id IS NOT NULL")
    hub_requests = materialize(shed_hub_load(ingested.filter(is_routed), settings))
    hub_admitted = hub_requests.filter("passed")
    delivery_plan = materialize(plan_deliveries(hub_admitted, sessions, settings))

    def select_outcome(
        df: DataFrame, outcome_sql: str, deliveries_sql: str = "0L"
    ) -> DataFrame:
        return df.selectExpr(
            "seq",
            "ingestor_id",
            f"{outcome_sql} AS outcome",
            f"{deliveries_sql} AS deliveries",
        )

    delivery_outcome_sql = "if(deliveries > 0, 'delivered', 'unheard')"
    outcomes = (
        select_outcome(
            messages_df.filter(~topic_matches(col("topic"), settings.topic_pattern)),
            "'off_topic'",
        )
        .union(select_outcome(rejected, "'rejected'"))
        .union(
            select_outcome(
                ingested.filter(~is_routed), "if(admitted, 'unrouted', 'dropped')"
            )
        )
        .union(select_outcome(hub_requests.filter("NOT passed"), "'hub_dropped'"))
        .union(
            select_outcome(
                count_receivers(hub_admitted, delivery_plan),
                delivery_outcome_sql,
                "deliveries",
            )
        )
    )
    feeds = fan_out_requests(encode_frames(hub_admitted), delivery_plan)
    run_concurrently(
        spark,
        lambda: quarantine_table(spark, output).replace(rejected),
        lambda: write_feeds(feeds, feeds_table(spark, output, READING_SCHEMA)),
        lambda: message_outcomes_table(spark, output).replace(outcomes),
    )
