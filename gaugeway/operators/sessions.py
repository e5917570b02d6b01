"""Build subscriber sessions from the gateways' connection log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, greatest, lit

from gaugeway.functions.timestamps import DAY, SECOND, period
from gaugeway.settings import DEFAULT_SETTINGS

SUBSCRIBER_KEYS = ["gateway_id", "subscriber_id"]


def subscriber_sessions(
    actions: DataFrame, timeout_seconds: int = DEFAULT_SETTINGS.heartbeat_seconds
) -> DataFrame:
    """Return one session per registered subscriber: ``start_at``, ``end_at`` and ``end_reason``.

    A session starts at the first register event. It ends at the first unregister at or after that,
    or after ``timeout_seconds`` without a pong, whichever comes first. A late pong does not reopen
    it. A timeout of 0 disables expiry, so ``end_at`` is null unless the subscriber unregisters.
    """
    return sessions_by_timeout(actions, [timeout_seconds]).drop("timeout_s")


def sessions_by_timeout(actions: DataFrame, timeouts: Sequence[int]) -> DataFrame:
    """Compute sessions for several timeouts in one pass, labeling each with its ``timeout_s``."""
    heartbeats = aggregate_heartbeats(actions, timeouts)
    return resolve_sessions(heartbeats, get_unregister_events(actions), timeouts).drop(
        "last_beat"
    )


def aggregate_heartbeats(actions: DataFrame, timeouts: Sequence[int]) -> DataFrame:
    """Aggregate register and pong events into ``first_sign``, ``registered_at`` and a pong range.

    Events are bucketed into periods as long as the shortest nonzero timeout. Gaps within a period
    are always shorter than the timeout, so only its first and last pong are needed.
    """
    period_micros = min(
        (timeout * SECOND for timeout in timeouts if timeout), default=DAY
    )
    return (
        actions.filter("action IN ('register', 'pong')")
        .groupBy(*SUBSCRIBER_KEYS, period("action_at", period_micros).alias("_period"))
        .agg(
            expr("min(action_at) AS first_sign"),
            expr("min(action_at) FILTER (WHERE action = 'register') AS registered_at"),
            expr("min(action_at) FILTER (WHERE action = 'pong') AS first_pong"),
            expr("max(action_at) FILTER (WHERE action = 'pong') AS last_pong"),
        )
        .drop("_period")
    )


def get_unregister_events(actions: DataFrame) -> DataFrame:
    """Return each subscriber's distinct unregister timestamps as ``left_at``."""
    unregister_events = actions.filter("action = 'unregister'")
    return unregister_events.selectExpr(
        *SUBSCRIBER_KEYS, "action_at AS left_at"
    ).distinct()


def resolve_sessions(
    heartbeats: DataFrame, unregister_events: DataFrame, timeouts: Sequence[int]
) -> DataFrame:
    """Build sessions, including ``last_beat``, the last heartbeat received before a timeout.

    Takes the outputs of ``aggregate_heartbeats`` and ``get_unregister_events``.
    """
    session_keys = [*SUBSCRIBER_KEYS, "timeout_s", "start_at"]
    preceding_window = Window.partitionBy(session_keys).orderBy("first_sign")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    timed_out = f"unix_micros(first_pong) >= unix_micros(_beat) + timeout_s * {SECOND}L"
    last_before_timeout = f"min(_beat) FILTER (WHERE {timed_out})"
    last_heartbeat = (
        f"coalesce({last_before_timeout}, greatest(start_at, max(last_pong)))"
    )
    sessions = (
        heartbeats.withColumn(
            "start_at", F.min("registered_at").over(Window.partitionBy(SUBSCRIBER_KEYS))
        )
        .filter("start_at IS NOT NULL")
        .withColumn("timeout_s", explode(lit(list(timeouts))))
        .withColumn(
            "_beat", greatest("start_at", F.max("last_pong").over(preceding_window))
        )
        .groupBy(session_keys)
        .agg(expr(last_heartbeat).alias("last_beat"))
    )
    deadline = (
        f"timestamp_micros(unix_micros(last_beat) + nullif(timeout_s, 0) * {SECOND}L)"
    )
    return (
        sessions.join(unregister_events, SUBSCRIBER_KEYS, "left")
        .groupBy(*session_keys, "last_beat")
        .agg(expr("min(left_at) FILTER (WHERE left_at >= start_at) AS left_at"))
        .withColumn("end_at", expr(f"least(left_at, {deadline})"))
        .selectExpr(
            "* EXCEPT (left_at)",
            "nvl2(end_at, if(end_at = left_at, 'unregister', 'timeout'), NULL) AS end_reason",
        )
    )
