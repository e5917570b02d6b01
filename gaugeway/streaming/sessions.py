"""Track subscriber sessions from the connection stream."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from gaugeway.functions.timestamps import SECOND, shift_timestamp
from gaugeway.operators.sessions import (
    SUBSCRIBER_KEYS,
    resolve_sessions,
    aggregate_heartbeats,
    get_unregister_events,
)
from gaugeway.session import materialize, run_concurrently
from gaugeway.settings import DEFAULT_SETTINGS, RelaySettings
from gaugeway.sources.inputs import read_validated_input, read_stream, require_locations
from gaugeway.sources.versioned import BatchId
from gaugeway.streaming.runner import BACKLOG_PACING, Pacing, StreamJob
from gaugeway.streaming.state import (
    BucketedState,
    PeriodState,
    StateTable,
    id_bucket,
    max_epoch_micros,
)

_SUBSCRIBER_SCHEMA = "gateway_id bigint, subscriber_id bigint"
_SESSION_SCHEMA = f"{_SUBSCRIBER_SCHEMA}, start_at timestamp, end_at timestamp, state string, last_beat timestamp"


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Return all sessions so far. ``state`` is either "open" or the reason the session ended."""
    return _read_stored_sessions(spark, output).drop("last_beat")


class SessionSource:
    """Provides sessions to the job at ``output`` and ``checkpoint`` from one of two sources.

    ``sessions`` is the output of a running ``start_subscriber_sessions`` job. Given the connection
    log at ``actions`` instead, that job is run on the log's new files concurrently with each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        actions: str | None,
        sessions: str | None,
        output: str,
        checkpoint: str,
        settings: RelaySettings,
        pacing: Pacing,
    ) -> None:
        if bool(actions) == bool(sessions):
            raise ValueError(
                "exactly one of the locations actions and sessions is needed"
            )
        if actions:
            read_validated_input(spark, actions, "subscriber_actions")
        elif not _open_sessions_table(spark, sessions).exists():
            raise FileNotFoundError(f"no sessions have been written under {sessions}")
        self._spark = spark
        self._location = sessions or f"{output}/state"
        self._timeout = settings.heartbeat_seconds * SECOND if actions else 0
        self._is_live = bool(pacing.interval)
        self._job: StreamJob | None = None
        self._start = actions and partial(
            start_subscriber_sessions,
            spark,
            actions=actions,
            output=self._location,
            checkpoint=f"{checkpoint}/sessions",
            heartbeat_seconds=settings.heartbeat_seconds,
            pacing=replace(pacing, interval=None),
        )

    @contextmanager
    def catching_up(self) -> Iterator[None]:
        """Process new connection log files while the enclosed batch runs."""
        if self._start and not self._job:
            self._job = self._start()
        elif self._job and self._is_live:
            self._job.start_again()
        try:
            yield
        finally:
            if self._job:
                self._job.wait()

    def since(self, since_us: int) -> DataFrame:
        """Return a superset of the sessions not ended by ``since_us`` (epoch microseconds)."""
        if self._job:
            self._job.wait()
        last_batch = self._job and self._job.last_batch
        stored_sessions = _read_stored_sessions(
            self._spark, self._location, since_us, last_batch
        )
        if not self._timeout:
            return stored_sessions
        # Traffic may be ahead of the connection log, but the heartbeat timeout still applies.
        expires_at = shift_timestamp("last_beat", self._timeout)
        return stored_sessions.withColumn("end_at", coalesce("end_at", expires_at))


def start_subscriber_sessions(
    spark: SparkSession,
    *,
    actions: str,
    output: str,
    checkpoint: str,
    heartbeat_seconds: int = DEFAULT_SETTINGS.heartbeat_seconds,
    pacing: Pacing = BACKLOG_PACING,
) -> StreamJob:
    """Open and close sessions based on a connection log ordered by ``action_at``.

    Timeouts use event time, so an action from any subscriber can expire inactive sessions. Ended
    sessions are bucketed by end time. Their subscribers cannot reconnect, and are bucketed by id.
    """
    require_locations(actions=actions, output=output, checkpoint=checkpoint)
    open_table = _open_sessions_table(spark, output)
    ended_table = _ended_sessions_table(spark, output, pacing)
    tombstone_table = BucketedState(
        spark, f"{output}/sessions/gone", _SUBSCRIBER_SCHEMA, id_bucket("subscriber_id")
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        previous_state = open_table.read_before(batch)
        event_times = batch_df.select("action_at").union(
            previous_state.select("last_beat")
        )
        subscribers = batch_df.select(SUBSCRIBER_KEYS).union(
            previous_state.select(SUBSCRIBER_KEYS)
        )
        watermark_us, buckets = run_concurrently(
            spark,
            lambda: max_epoch_micros(event_times, "action_at"),
            lambda: tombstone_table.touched(subscribers),
        )
        if watermark_us is None:
            return
        tombstones = tombstone_table.read_buckets(buckets, batch)
        updated_sessions = _update_sessions(
            previous_state, batch_df, watermark_us, heartbeat_seconds
        )
        current_sessions = materialize(
            updated_sessions.join(tombstones, SUBSCRIBER_KEYS, "left_anti")
        )
        finalized = current_sessions.filter("settled").to(ended_table.schema)

        def write_sessions() -> None:
            ended_table.replace(
                finalized.union(
                    ended_table.read_buckets(ended_table.touched(finalized), batch)
                ),
                batch,
            )
            # Write open sessions last, as readers use their version. An extra row stores the watermark.
            watermark_df = spark.sql(
                f"SELECT timestamp_micros({watermark_us}) AS last_beat"
            )
            open_table.replace(
                current_sessions.filter("NOT settled").unionByName(watermark_df, True),
                batch,
            )

        run_concurrently(
            spark,
            write_sessions,
            lambda: tombstone_table.replace(
                tombstones.union(finalized.select(SUBSCRIBER_KEYS)), batch
            ),
        )

    options = pacing.source_options()
    stream = read_stream(spark, actions, "subscriber_actions", checkpoint, **options)
    return StreamJob(stream, process_batch, checkpoint, pacing)


def _read_stored_sessions(
    spark: SparkSession,
    output: str,
    since_us: int | None = None,
    last_batch: BatchId | None = None,
) -> DataFrame:
    open_table = _open_sessions_table(spark, output)
    ended_table = _ended_sessions_table(spark, output)
    last_batch = last_batch or open_table.last_batch()
    if last_batch is None:
        return open_table.read()
    current_state = open_table.read_before(last_batch.plus(1))
    if since_us is None:
        buckets = ended_table.buckets()
    else:
        buckets = ended_table.spanning(
            since_us, max_epoch_micros(current_state, "last_beat")
        )
    return current_state.filter("start_at IS NOT NULL").union(
        ended_table.read_buckets(buckets, last_batch.plus(1))
    )


def _update_sessions(
    previous_state: DataFrame,
    actions: DataFrame,
    watermark_us: int,
    timeout_seconds: int,
) -> DataFrame:
    """Apply new actions to the sessions that are not yet finalized.

    More actions may arrive with the watermark's timestamp, so a session ending exactly then is not
    finalized yet, and an unmatched unregister is buffered for a register with the same timestamp.
    """
    watermark_sql = f"timestamp_micros({watermark_us})"
    previous_heartbeats = previous_state.filter("start_at IS NOT NULL").selectExpr(
        *SUBSCRIBER_KEYS,
        "start_at AS first_sign",
        "start_at AS registered_at",
        "last_beat AS last_pong",
    )
    heartbeats = aggregate_heartbeats(actions, [timeout_seconds]).unionByName(
        previous_heartbeats, allowMissingColumns=True
    )
    previous_unregisters = previous_state.filter("state = 'unregister'").select(
        *SUBSCRIBER_KEYS, "end_at"
    )
    unregisters = get_unregister_events(actions).union(previous_unregisters)
    sessions = resolve_sessions(heartbeats, unregisters, [timeout_seconds]).withColumns(
        {
            "state": expr(f"if(end_at <= {watermark_sql}, end_reason, 'open')"),
            "settled": expr(f"(end_at < {watermark_sql}) IS TRUE"),
            "end_at": expr(f"if(end_at <= {watermark_sql}, end_at, NULL)"),
        }
    )
    pending_unregisters = (
        unregisters.filter(f"left_at = {watermark_sql}")
        .distinct()
        .selectExpr(
            *SUBSCRIBER_KEYS,
            "left_at AS end_at",
            "'unregister' AS state",
            "false AS settled",
        )
    )
    return sessions.unionByName(pending_unregisters, allowMissingColumns=True)


def _open_sessions_table(spark: SparkSession, output: str) -> StateTable:
    return StateTable(spark, f"{output}/sessions/open", _SESSION_SCHEMA)


def _ended_sessions_table(
    spark: SparkSession, output: str, pacing: Pacing = BACKLOG_PACING
) -> PeriodState:
    return PeriodState(
        spark,
        f"{output}/sessions/ended",
        _SESSION_SCHEMA,
        "end_at",
        pacing.state_minutes,
    )
