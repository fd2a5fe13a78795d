"""Streaming trip matching and the resulting stop arrivals.

Completed trips are immutable, and trip segmentation looks back at most one visit. Per-session state is therefore
limited to the direction, the trip count, the first and last ping of each stay since the last finalized visit, and the
few earlier stays that can affect the open trip's match. State does not grow while a bus is parked or a trip runs long.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stopwise.operators.joins import LookupTable, lookup_join, union
from stopwise.operators.lineage import materialize
from stopwise.operators.matching import match_trips, stop_arrivals, with_arrivals
from stopwise.operators.ordered import OrderedGroups, after, before
from stopwise.operators.trips import (
    NO_DIRECTION,
    TRIP_KEY,
    closed_trips,
    split_sessions,
    first_ping_sql,
    prune_stays,
)
from stopwise.operators.visits import (
    BUS_KEY,
    SESSION_KEY,
    find_stays,
    find_visits,
    order_timeline,
    build_timeline,
)
from stopwise.plans.network import Network
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.schemas import Table
from stopwise.streaming.base import DoubleBufferedTable, FinalizedBatch, OrderedPingJob

_PROGRESS_COLUMNS = ["earlier_trips", "last_direction"]
_VISITS_IN_FIRST_TRIP = 4
_PING_STRUCT = "struct(t_ms, lon, lat)"

OPEN_TIMELINE = Table(
    "open_timeline",
    """monitor_id string, line_no string, is_span boolean, t_ms bigint, last_ms bigint, pings bigint, lon double,
    lat double, cell string, on_line boolean, terminal_lng double, terminal_lat double, earlier_trips int,
    last_direction int, earlier_stays array<struct<t_ms:bigint,lon:double,lat:double,cell:string,left_ms:bigint>>""",
)
ARRIVALS = Table(
    "arrivals",
    """monitor_id string, session_ms bigint, trip_no int, arrival_no int, line_no string, direction int, stop_seq int,
    stop_name string, t_ms bigint, source string""",
)


class CompletedTripJob(OrderedPingJob):
    """Base class for jobs that process the trips completed in each batch.

    Duplicates are included in a session's ping count. This does not affect the output, because a completed trip's
    visits alone satisfy ``min_session_pings``.
    """

    def __init__(
        self, store: ParquetStore, network: Network, rules: Rules = DEFAULT_RULES
    ):
        if rules.min_session_pings > _VISITS_IN_FIRST_TRIP:
            raise ValueError(
                "a finished trip is published at once, so it can't wait for its session to grow"
            )
        if rules.keep_open:
            raise ValueError("a live job publishes only finished trips")
        super().__init__(store, rules)
        self.network = network.resized(rules.cell_size_m)
        self._open = DoubleBufferedTable(store, OPEN_TIMELINE)

    @abstractmethod
    def publish(self, batch: FinalizedBatch, completed_trips: DataFrame) -> None:
        """Update the job's tables with newly completed trips and their arrivals."""

    def process(self, batch: FinalizedBatch) -> None:
        prev_state = self._open.before(batch.batch_id)
        incoming = build_timeline(
            self.network.place(batch.pings), self.network.stop_cells, self.rules
        ).selectExpr("*", "0 AS earlier_trips", f"{NO_DIRECTION} AS last_direction")
        timeline = order_timeline(
            prev_state.drop("earlier_stays").unionByName(incoming)
        )
        segments = self._pieces(timeline, prev_state)
        if not batch.is_last:
            segments = materialize(segments)
            self._open.write(
                batch.batch_id, self._still_open(timeline, segments, batch.horizon_ms)
            )
        matches = match_trips(closed_trips(segments), self.network.lines)
        self.publish(batch, with_arrivals(matches, self.rules.max_hop_s))

    def _pieces(self, timeline: OrderedGroups, prev_state: DataFrame) -> DataFrame:
        """Split sessions into segments, prepending the stored stays of trips that started in an earlier batch."""
        visits = find_visits(
            find_stays(timeline, self.rules, inherited=_PROGRESS_COLUMNS), self.rules
        )
        segments = split_sessions(
            visits.window(previous_visit=before(f"IF(opens, {_PING_STRUCT}, NULL)")),
            self.network.lines,
            earlier_trips="earlier_trips",
            last_direction="last_direction",
            fields=["previous_visit"],
        )
        open_trips = prev_state.where("size(earlier_stays) > 0").selectExpr(
            *BUS_KEY,
            "t_ms AS session_ms",
            "earlier_trips + 1 AS trip_no",
            "earlier_stays",
        )
        last_stay = "element_at(stays, -1)"
        current_stays = "transform(stays, stay -> struct(stay.t_ms, stay.lon, stay.lat, stay.cell, stay.left_ms))"
        return segments.join(open_trips, TRIP_KEY, "left").withColumns(
            {
                "resume_ping": expr(
                    f"IF(resume_visit = last_visit, {first_ping_sql(last_stay)}, {last_stay}.previous_visit)"
                ),
                "stays": expr(f"coalesce(earlier_stays, array()) || {current_stays}"),
            }
        )

    def _still_open(
        self, timeline: OrderedGroups, segments: DataFrame, horizon_ms: int
    ) -> DataFrame:
        """Build each open session's state: one span, plus the stay endpoints from its last finalized visit onward."""
        last_segments = (
            segments.where("NOT is_closed")
            .groupBy(*SESSION_KEY)
            .agg(
                expr(
                    "max_by(struct(trip_no, direction, resume_ping, stays), trip_no) AS piece"
                )
            )
            .selectExpr(*SESSION_KEY, "piece.*")
            .withColumn(
                "stays",
                expr(
                    f"filter(stays, stay -> trip_no > 0 AND {first_ping_sql('stay')} < resume_ping)"
                ),
            )
        )
        open_sessions = materialize(
            find_stays(timeline.where("is_span"), self.rules)
            .rows.groupBy(*SESSION_KEY)
            .agg(F.max("last_ms").alias("last_ms"), F.sum("pings").alias("pings"))
            .where(f"last_ms + {self.rules.session_gap_ms} >= {horizon_ms}")
            .join(prune_stays(last_segments, self.network.lines), SESSION_KEY, "left")
        )
        spans = open_sessions.selectExpr(
            *BUS_KEY,
            "true AS is_span",
            "session_ms AS t_ms",
            "last_ms",
            "pings",
            "greatest(trip_no - 1, 0) AS earlier_trips",
            f"coalesce(direction, {NO_DIRECTION}) AS last_direction",
            "stays AS earlier_stays",
        )
        # A session below the minimum ping count has no segments yet, so all of its pings must be retained.
        below_min_pings = f"pings < {self.rules.min_session_pings} AS is_young"
        resume_points = LookupTable.of(
            open_sessions.selectExpr(*SESSION_KEY, "resume_ping", below_min_pings)
        )
        stay_endpoints = (
            timeline.where("NOT is_span")
            .map(lambda pings: lookup_join(pings, resume_points, BUS_KEY))
            .where(f"IF(is_young, t_ms >= session_ms, {_PING_STRUCT} >= resume_ping)")
            .within("session_ms")
            .window(previous_cell=before("cell"), next_cell=after("cell"))
            .rows.where(
                f"is_young OR {_PING_STRUCT} = resume_ping OR NOT (cell <=> previous_cell AND cell <=> next_cell)"
            )
        )
        return union(spans, stay_endpoints)


class StopArrivals(CompletedTripJob):
    """Publishes each trip's stop arrivals once the trip is complete."""

    def publish(self, batch: FinalizedBatch, completed_trips: DataFrame) -> None:
        self.append(ARRIVALS, batch.batch_id, stop_arrivals(completed_trips))

    def result(self) -> DataFrame:
        """Return the stop arrivals of all completed trips."""
        return self.store.read(ARRIVALS)
