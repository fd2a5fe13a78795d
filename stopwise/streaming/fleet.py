"""Streaming fleet monitoring: latest positions, line activity, vehicle sessions and signal loss alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    session_window,
    unix_millis,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from stopwise.functions.times import MINUTE_MS
from stopwise.operators.lineage import materialize
from stopwise.operators.sessions import sessionize_spans, slot_spans, with_slot
from stopwise.plans.network import Network
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.gps import PING_COLUMNS, filter_on_grid
from stopwise.sources.schemas import Table
from stopwise.streaming.base import (
    DoubleBufferedTable,
    FinalizedBatch,
    OrderedPingJob,
    StreamingJob,
    WindowedJob,
)
from stopwise.streaming.feed import EVENT_TIME_SHIFT_MS, timely_pings

POSITIONS = Table(
    "positions",
    "monitor_id string, t_ms bigint, lon double, lat double, cell string, line_no string, at_stop boolean",
)
LINE_ACTIVITY = Table(
    "line_activity",
    "line_no string, window_ms bigint, pings bigint, buses bigint, at_stop_pings bigint",
)
SESSIONS = Table(
    "sessions", "monitor_id string, session_ms bigint, end_ms bigint, pings bigint"
)
LAST_SEEN = Table("last_seen", "monitor_id string, last_ms bigint, is_silent boolean")
SIGNAL_ALERTS = Table(
    "signal_alerts",
    "batch_id bigint, monitor_id string, last_seen_ms bigint, back_ms bigint",
)


class LatestPositions(StreamingJob):
    """Tracks the latest position of each bus. A late-arriving ping never overwrites a newer one."""

    def __init__(
        self, store: ParquetStore, network: Network, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(store, rules)
        self.network = network
        self._positions = DoubleBufferedTable(store, POSITIONS)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        pings = filter_on_grid(timely_pings(stream, self.rules.time_zone))
        return {"positions": pings.writeStream.foreachBatch(self._upsert)}

    def result(self) -> DataFrame:
        """Return the latest position of each tracker."""
        return self._positions.latest()

    def _upsert(self, pings: DataFrame, batch_id: int) -> None:
        latest_pings = (
            self._positions.before(batch_id)
            .select(*PING_COLUMNS)
            .unionByName(pings)
            .groupBy("monitor_id")
            .agg(expr("max(struct(t_ms, lon, lat)) AS newest"))
            .select("monitor_id", "newest.*")
        )
        self._positions.write(
            batch_id,
            self.network.with_at_stop(self.network.with_line(latest_pings, "left")),
        )


class LineActivity(WindowedJob):
    """Counts pings and distinct reporting buses per line and tumbling window."""

    table = LINE_ACTIVITY

    def __init__(
        self,
        store: ParquetStore,
        network: Network,
        rules: Rules = DEFAULT_RULES,
        window_ms: int = 5 * MINUTE_MS,
    ):
        super().__init__(store, rules)
        self.network = network
        self.window_ms = window_ms

    def aggregate(self, pings: DataFrame) -> DataFrame:
        duration, offset = (
            f"{ms} milliseconds"
            for ms in (self.window_ms, EVENT_TIME_SHIFT_MS % self.window_ms)
        )
        # Structured Streaming doesn't support distinct aggregations, so aggregate per bus first.
        return (
            self.network.with_at_stop(self.network.with_line(pings))
            .groupBy(
                window("event_time", duration, startTime=offset),
                "line_no",
                "monitor_id",
            )
            .agg(count("*").alias("pings"), count_if("at_stop").alias("at_stop_pings"))
            .groupBy("window", "line_no")
            .agg(
                F.sum("pings").alias("pings"),
                count("*").alias("buses"),
                F.sum("at_stop_pings").alias("at_stop_pings"),
            )
            .withColumn("window_ms", unix_millis("window.start") - EVENT_TIME_SHIFT_MS)
        )


class VehicleSessions(WindowedJob):
    """Writes each vehicle session once the inactivity after it exceeds the session gap."""

    table = SESSIONS

    def aggregate(self, pings: DataFrame) -> DataFrame:
        return (
            pings.groupBy(
                "monitor_id",
                session_window(
                    "event_time", f"{self.rules.session_gap_ms} milliseconds"
                ),
            )
            .agg(
                F.min("t_ms").alias("session_ms"),
                F.max("t_ms").alias("end_ms"),
                count("*").alias("pings"),
            )
            .where(col("pings") >= self.rules.min_session_pings)
        )


class SignalLoss(OrderedPingJob):
    """Logs an alert once a tracker's outage is confirmed to exceed ``max_silence_ms``, and again on recovery."""

    def __init__(
        self,
        store: ParquetStore,
        rules: Rules = DEFAULT_RULES,
        max_silence_ms: int = 5 * MINUTE_MS,
    ):
        super().__init__(store, rules)
        self.max_silence_ms = max_silence_ms
        self._last_seen = DoubleBufferedTable(store, LAST_SEEN)

    def process(self, batch: FinalizedBatch) -> None:
        threshold_ms = self.max_silence_ms
        prev_state = self._last_seen.before(batch.batch_id).selectExpr(
            "*", "last_ms AS first_ms"
        )
        spans = prev_state.unionByName(
            slot_spans(with_slot(batch.pings, threshold_ms)), allowMissingColumns=True
        )
        spans = materialize(
            sessionize_spans(spans, threshold_ms).selectExpr(
                "monitor_id",
                "first_ms",
                "last_ms",
                "previous_ms",
                "lead(first_ms) OVER (PARTITION BY monitor_id ORDER BY first_ms) IS NULL AS is_newest",
                "is_silent <=> true AS was_silent",
                f"last_ms + {threshold_ms} < {batch.horizon_ms} AS is_silent",
            )
        )
        loss_alerts = spans.where(
            "is_newest AND is_silent AND NOT was_silent"
        ).selectExpr("monitor_id", "last_ms AS last_seen_ms", "bigint(NULL) AS back_ms")
        recovery_alerts = spans.where(
            f"first_ms - previous_ms > {threshold_ms}"
        ).selectExpr("monitor_id", "previous_ms AS last_seen_ms", "first_ms AS back_ms")
        self.append(
            SIGNAL_ALERTS, batch.batch_id, loss_alerts.unionByName(recovery_alerts)
        )
        self._last_seen.write(batch.batch_id, spans.where("is_newest"))

    def result(self) -> DataFrame:
        """Return one row per outage. ``back_ms`` is null while the outage is ongoing."""
        alerts = self.store.read(SIGNAL_ALERTS)
        return alerts.groupBy("monitor_id", "last_seen_ms").agg(
            F.max("back_ms").alias("back_ms")
        )
