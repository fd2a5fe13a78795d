"""Live headway and delay tables, updated incrementally for the keys affected by each batch's trips.

Both jobs keep a history table, but rescan it only for the few keys that can't be updated incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr, lit

from stopwise.operators.delays import duration_histogram, count_late_runs_sql
from stopwise.operators.headways import APPROACH_KEY
from stopwise.operators.joins import LookupTable, lookup_join, union
from stopwise.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from stopwise.operators.matching import LINK_KEY, link_runs, stop_events
from stopwise.operators.ordered import OrderedGroups, after, greatest_before, total
from stopwise.plans.network import Network
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.schemas import Table
from stopwise.streaming.base import (
    DatePartitionedStateTable,
    DoubleBufferedTable,
    FinalizedBatch,
)
from stopwise.streaming.trips import CompletedTripJob

EVENTS = Table(
    "stop_events", "line_no string, prev_stop string, stop_name string, t_ms bigint"
)
HEADWAY_BOARD = Table(
    "headway_board",
    """line_no string, prev_stop string, stop_name string, event_count bigint, last_ms bigint, last_wait_ms bigint,
    max_wait_ms bigint, starts array<bigint>, ends array<bigint>, hidden_ms bigint""",
)
RUN_COUNTS = Table(
    "run_counts",
    """batch_id bigint, service_date date, line_no string, from_stop string, to_stop string, hour int,
    duration_ms bigint, runs bigint""",
)
LINK_DELAYS = Table(
    "link_delays",
    """line_no string, from_stop string, to_stop string, service_date date, hour int, std_ms bigint, runs bigint,
    avg_ms bigint, rate double, total_ms bigint, late_runs bigint""",
)

_LINK_DATE_KEY = [*LINK_KEY, "service_date"]
_IS_MAX_WAIT_UNCERTAIN = "coalesce(max_wait_ms, 0) < hidden_ms"


class HeadwayBoard(CompletedTripJob):
    """Tracks the latest and the longest wait at every stop.

    Trips finish at different times, so an event can arrive out of order and split an existing wait. Each stop's state
    therefore tracks its ``known_waits`` longest waits and its latest one, as gaps between the ``ends`` and ``starts``
    of event intervals. ``hidden_ms`` is an upper bound on any wait within an interval. A stop is recomputed from the
    event history only if new events shorten all of its tracked waits to below that bound.
    """

    def __init__(
        self,
        store: ParquetStore,
        network: Network,
        rules: Rules = DEFAULT_RULES,
        known_waits: int = 16,
    ):
        super().__init__(store, network, rules)
        self.known_waits = known_waits
        self._board = DoubleBufferedTable(store, HEADWAY_BOARD)

    def publish(self, batch: FinalizedBatch, timed_trips: DataFrame) -> None:
        self.append(
            EVENTS, batch.batch_id, stop_events(timed_trips).where("line_no != ''")
        )
        events = self.store.read_partitions(EVENTS, "batch_id", [batch.batch_id])
        board = self._board.before(batch.batch_id)
        affected_stops = materialize(events.groupBy(*APPROACH_KEY).count())
        updated = self._rows_after(
            events,
            affected_stops,
            board.join(affected_stops, APPROACH_KEY, "left_semi"),
        )
        updated, uncertain_count = materialize_with_count(
            updated, _IS_MAX_WAIT_UNCERTAIN
        )
        if uncertain_count:
            uncertain_stops = updated.where(_IS_MAX_WAIT_UNCERTAIN).selectExpr(
                *APPROACH_KEY, "event_count AS count"
            )
            history = lookup_join(
                self.store.read(EVENTS), uncertain_stops, APPROACH_KEY, "left_semi"
            )
            updated = union(
                updated.where(f"NOT ({_IS_MAX_WAIT_UNCERTAIN})"),
                self._rows_after(history, uncertain_stops, board.limit(0)),
            )
        self._board.write(
            batch.batch_id,
            union(board.join(affected_stops, APPROACH_KEY, "left_anti"), updated),
        )

    def result(self) -> DataFrame:
        """Return one row per line, previous stop and stop with at least ``min_stop_events`` events."""
        eligible_stops = self._board.latest().where(
            f"event_count >= {self.rules.min_stop_events}"
        )
        return eligible_stops.drop("starts", "ends", "hidden_ms")

    def _rows_after(
        self, events: DataFrame, event_counts: DataFrame, board: DataFrame
    ) -> DataFrame:
        """Merge events into the board as zero-length intervals. ``event_counts`` holds their ``count`` per stop."""
        intervals = union(
            events.selectExpr(
                *APPROACH_KEY,
                "t_ms AS start_ms",
                "t_ms AS end_ms",
                "1L AS events",
                "0L AS hidden",
            ),
            board.selectExpr("*", "posexplode(starts) AS (place, start_ms)").selectExpr(
                *APPROACH_KEY,
                "start_ms",
                "ends[place] AS end_ms",
                "IF(place = 0, event_count, 0) AS events",
                "IF(place = 0, hidden_ms, 0) AS hidden",
            ),
        )
        is_boundary = "previous_ms IS NULL OR next_ms IS NULL"
        rank_window = f"PARTITION BY {', '.join(APPROACH_KEY)} ORDER BY {is_boundary} DESC, wait_ms DESC, start_ms"
        max_intervals = self.known_waits + 2
        return (
            OrderedGroups.of(
                intervals, APPROACH_KEY, ["start_ms", "end_ms"], sizes=event_counts
            )
            .window(
                previous_ms=greatest_before("end_ms"),
                next_ms=after("start_ms"),
                event_count=total("events"),
                hidden_ms=total("hidden"),
            )
            .rows.selectExpr("*", "start_ms - previous_ms AS wait_ms")
            .where(f"{is_boundary} OR wait_ms > 0")
            .selectExpr("*", f"row_number() OVER ({rank_window}) AS rank")
            .where(f"rank <= {max_intervals + 1}")
            .groupBy(*APPROACH_KEY, "event_count")
            .agg(
                F.max("start_ms").alias("last_ms"),
                expr("max(IF(next_ms IS NULL, wait_ms, NULL)) AS last_wait_ms"),
                F.max("wait_ms").alias("max_wait_ms"),
                expr(
                    f"sort_array(collect_list(IF(rank <= {max_intervals}, start_ms, NULL))) AS starts"
                ),
                expr(
                    f"sort_array(collect_list(IF(rank <= {max_intervals}, previous_ms, NULL))) AS ends"
                ),
                expr(
                    f"max(IF(rank <= {max_intervals}, hidden_ms, wait_ms)) AS hidden_ms"
                ),
            )
            .withColumn("ends", array_append("ends", col("last_ms")))
        )


class LinkDelays(CompletedTripJob):
    """Tracks hourly delay rates, using each link's fastest run of the service date as the baseline.

    New runs are added to the hourly totals. A faster run changes which of the date's earlier runs count as late, so
    when a link's baseline drops, its hourly totals are recomputed from that date's stored duration histogram.
    """

    def __init__(
        self, store: ParquetStore, network: Network, rules: Rules = DEFAULT_RULES
    ):
        super().__init__(store, network, rules)
        self._delays = DatePartitionedStateTable(store, LINK_DELAYS)

    def publish(self, batch: FinalizedBatch, timed_trips: DataFrame) -> None:
        run_counts = duration_histogram(
            link_runs(timed_trips), ["service_date", "hour"], self.rules.time_zone
        )
        run_counts, dates = materialize_with_metrics(
            run_counts, "array_join(collect_set(string(service_date)), ' ')"
        )
        dates = dates.split()
        self.store.replace_dates(
            RUN_COUNTS,
            run_counts.withColumn("batch_id", lit(batch.batch_id)),
            "batch_id",
        )
        prev_totals = self._delays.before(batch.batch_id, dates)
        baselines, lowered_baseline_count = LookupTable.observing(
            union(prev_totals, run_counts)
            .groupBy(*_LINK_DATE_KEY)
            .agg(
                expr("least(min(std_ms), min(duration_ms)) AS std_ms"),
                expr("(min(duration_ms) < min(std_ms)) <=> true AS has_fallen"),
            ),
            "count_if(has_fallen)",
        )
        runs = lookup_join(run_counts, baselines, _LINK_DATE_KEY).where(
            "NOT has_fallen"
        )
        if lowered_baseline_count:
            history = self.store.read_partitions(RUN_COUNTS, "service_date", dates)
            runs = union(
                runs,
                lookup_join(history, baselines, _LINK_DATE_KEY).where("has_fallen"),
            )
            prev_totals = lookup_join(
                prev_totals.drop("std_ms"), baselines, _LINK_DATE_KEY
            ).where("NOT has_fallen")
        self._delays.write(batch.batch_id, dates, self._added_up(prev_totals, runs))

    def result(self) -> DataFrame:
        """Return one row per link, service date and hour."""
        return self._delays.latest().drop("total_ms", "late_runs")

    def _added_up(self, prev_totals: DataFrame, runs: DataFrame) -> DataFrame:
        group_key = [*_LINK_DATE_KEY, "hour", "std_ms"]
        new_totals = runs.groupBy(*group_key).agg(
            F.sum("runs").alias("runs"),
            expr("sum(duration_ms * runs) AS total_ms"),
            expr(f"{count_late_runs_sql(self.rules.delay_factor)} AS late_runs"),
        )
        return (
            union(prev_totals, new_totals)
            .groupBy(*group_key)
            .agg(
                *(F.sum(name).alias(name) for name in ("runs", "total_ms", "late_runs"))
            )
            .selectExpr("*", "total_ms DIV runs AS avg_ms", "late_runs / runs AS rate")
        )
