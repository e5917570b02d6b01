"""Second stage of the relay: load shedding, fan-out, subscriber eviction and feed writes."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_micros

from gaugeway.operators.delivery import fan_out_requests, plan_deliveries
from gaugeway.operators.encode import encode_frames
from gaugeway.operators.quota import GATEWAY_WINDOW_KEYS, shed_hub_load, with_window
from gaugeway.operators.sessions import SUBSCRIBER_KEYS
from gaugeway.session import materialize, run_concurrently
from gaugeway.settings import RelaySettings
from gaugeway.sources.outputs import write_feeds
from gaugeway.sources.scratch import columnar
from gaugeway.sources.versioned import BatchId, VersionedTable
from gaugeway.streaming.runner import Pacing
from gaugeway.streaming.sessions import SessionSource
from gaugeway.streaming.state import PeriodState, StateTable

_DELIVERY_COUNTS_SCHEMA = (
    "gateway_id bigint, subscriber_id bigint, delivered bigint, evicted boolean"
)


class Hub:
    """Delivers batches of requests, or any events with a ``frame`` column, to ``sessions``.

    Per-window counts for each gateway and session are retained indefinitely, so arbitrarily late
    rows are matched to their window's quotas and the sessions active at that time. Running totals
    for active sessions are also cached, so typical batches do not read historical windows.
    """

    def __init__(
        self,
        sessions: SessionSource,
        feeds: VersionedTable,
        output: str,
        settings: RelaySettings,
        pacing: Pacing,
    ) -> None:
        self._spark = spark = feeds.spark
        self._sessions = sessions
        self._feeds = feeds
        self._settings = settings
        self._totals = StateTable(
            spark, f"{output}/state/hub_totals", _DELIVERY_COUNTS_SCHEMA
        )
        # Rows with a null subscriber_id hold the number of events the gateway admitted.
        self._windows = PeriodState(
            spark,
            f"{output}/state/hub_windows",
            f"{_DELIVERY_COUNTS_SCHEMA}, window_start timestamp",
            "window_start",
            pacing.state_minutes,
        )

    def process(self, df: DataFrame, batch: BatchId, order: Sequence[str] = ()) -> None:
        """Deliver ``df`` in arrival order or by ``order``. ``df`` is evaluated multiple times."""
        counts_df = materialize(
            with_window(df, self._settings).groupBy(GATEWAY_WINDOW_KEYS).count()
        )
        periods = self._windows.touched(counts_df)
        if not periods:
            return
        state_df = self._windows.read_buckets(periods, batch)
        usage_df = state_df.filter("subscriber_id IS NULL").withColumnRenamed(
            "delivered", "used"
        )

        def apply_quota() -> DataFrame:
            flagged_df = shed_hub_load(
                df, self._settings, usage_df, order, counts=counts_df, uses_slots=True
            )
            return flagged_df.filter("passed")

        with ExitStack() as stack:
            admitted_df, (sessions_df, totals_df) = run_concurrently(
                self._spark,
                lambda: stack.enter_context(columnar(apply_quota())),
                lambda: self._audience(periods, batch),
            )
            history = totals_df, state_df
            plan_df = materialize(
                plan_deliveries(
                    admitted_df, sessions_df, self._settings, history, counts_df
                )
            )
            frames_df = (
                admitted_df
                if "frame" in admitted_df.columns
                else encode_frames(admitted_df)
            )
            windows_df = self._recounted(state_df, plan_df, counts_df)
            has_ended = unix_micros("end_at") < periods[-1] * self._windows.length
            active_df = sessions_df.filter(~has_ended.eqNullSafe(True)).select(
                SUBSCRIBER_KEYS
            )
            active_totals_df = active_df.join(
                _merge_delivery_counts([totals_df, plan_df], SUBSCRIBER_KEYS),
                SUBSCRIBER_KEYS,
                "left",
            )
            run_concurrently(
                self._spark,
                lambda: write_feeds(
                    fan_out_requests(frames_df, plan_df), self._feeds, batch
                ),
                lambda: self._windows.replace(windows_df, batch),
                lambda: self._totals.replace(active_totals_df, batch),
            )

    def _recounted(
        self, state_df: DataFrame, plan_df: DataFrame, counts_df: DataFrame
    ) -> DataFrame:
        """Return updated per-window counts. Each gateway admits up to its remaining quota."""
        arrival_count = expr("coalesce(sum(count), 0) AS arrived")
        windows_df = _merge_delivery_counts(
            [state_df, plan_df, counts_df],
            [*SUBSCRIBER_KEYS, "window_start"],
            arrival_count,
        )
        delivered_count = "coalesce(delivered, 0)"
        remaining_quota = (
            f"greatest({self._settings.hub_capacity} - {delivered_count}, 0)"
        )
        return windows_df.withColumn(
            "delivered", expr(f"{delivered_count} + least(arrived, {remaining_quota})")
        )

    def _audience(
        self, periods: list[int], batch: BatchId
    ) -> tuple[DataFrame, DataFrame]:
        """Return the sessions relevant to ``periods`` and their cumulative delivery counts."""
        period_length = self._windows.length
        upper_bound = f"timestamp_micros({(periods[-1] + 1) * period_length + self._settings.window})"
        cached_totals_df = self._totals.read_before(batch)
        sessions_df = materialize(
            self._sessions.since(periods[0] * period_length)
            .join(
                cached_totals_df.selectExpr(*SUBSCRIBER_KEYS, "true AS is_ready"),
                SUBSCRIBER_KEYS,
                "left",
            )
            .filter(f"is_ready OR start_at < {upper_bound}")
        )
        uncached_sessions_df = sessions_df.filter("is_ready IS NULL")
        start_micros, end_micros = uncached_sessions_df.selectExpr(
            f"unix_micros(min(start_at)) - {self._settings.window}",
            f"unix_micros(max(coalesce(end_at, {upper_bound})))",
        ).first()
        buckets = (
            []
            if start_micros is None
            else self._windows.spanning(start_micros, end_micros)
        )
        history_df = self._windows.read_buckets(buckets, batch).join(
            uncached_sessions_df, SUBSCRIBER_KEYS, "semi"
        )
        return sessions_df, _merge_delivery_counts(
            [cached_totals_df, history_df], SUBSCRIBER_KEYS
        )


def _merge_delivery_counts(
    dfs: list[DataFrame], keys: list[str], *extra_aggs: Column
) -> DataFrame:
    combined_df, *other_dfs = dfs
    for df in other_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.groupBy(keys).agg(
        expr("sum(delivered) AS delivered"),
        expr("bool_or(evicted) AS evicted"),
        *extra_aggs,
    )
