"""Splitting of sessions into directional trips, based on the trend in distance to the terminal.

The splitting rule processes each visit's trend in order. The first steady trend sets the bus's
direction and starts its first trip. An unsteady trend ends the trip at the following visit, where the
next trip starts. A steady trend in the opposite direction reverses the direction without ending the trip.
After a reversal or an unsteady trend, the rule skips one visit, whose trend overlaps the previous one.

Which visits are skipped depends on all earlier visits, so the rule is a small finite-state machine. Its
transition table is built here and applied by Spark.
"""

from collections.abc import Sequence
from enum import Enum
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from stopwise.operators.automata import Automaton, cut
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.ordered import BLOCK_COLUMN, OrderedGroups, before, row_number
from stopwise.operators.visits import LEAVING, NEARING, SESSION_KEY, UNSTEADY
from stopwise.sources.gps import PING_COLUMNS, PING_ORDER

TRIP_KEY = [*SESSION_KEY, "trip_no"]
TRIP_ID_COLUMNS = ["monitor_id", "session_ms", "trip_no"]
TRIP_EXTENT_COLUMNS = [
    *TRIP_ID_COLUMNS,
    "line_no",
    "direction",
    "first_visit",
    "last_visit",
    "start_ms",
    "end_ms",
]

NO_DIRECTION = -1

# An unfinished trip counts as open once it has the three visits needed to establish a trend.
IS_OPEN = "trip_no > 0 AND NOT is_closed AND last_visit - first_visit >= 2"

# A stay's input symbol is its trend, _NO_TREND for a session's first or last visit, or _NO_VISIT if it isn't a visit.
_NO_TREND, _NO_VISIT = 3, 4
_SYMBOLS = (NEARING, LEAVING, UNSTEADY, _NO_TREND, _NO_VISIT)

_READING, _PASSING_OVER, _CLOSING = _PHASES = range(3)
_STATES = list(product((NO_DIRECTION, NEARING, LEAVING), _PHASES))


class SplitStrategy(Enum):
    """Whether to skip or process the visit after an unsteady trend."""

    RESTART = "pass over the next visit"
    SLIDE = "read the next visit"


def _next_state(
    direction: int, phase: int, trend: int, strategy: SplitStrategy
) -> tuple[int, int]:
    should_restart = strategy is SplitStrategy.RESTART
    if trend == _NO_TREND and phase == _PASSING_OVER:
        # This is the session's last visit. Keep the phase so the final state records that it was skipped.
        return direction, _PASSING_OVER
    if (
        trend == _NO_TREND
        or phase == _PASSING_OVER
        or (phase == _CLOSING and should_restart)
    ):
        return direction, _READING
    if trend == UNSTEADY:
        if direction != NO_DIRECTION:
            return direction, _CLOSING
        return direction, _PASSING_OVER if should_restart else _READING
    return trend, _READING if direction in (NO_DIRECTION, trend) else _PASSING_OVER


def _build_automaton(strategy: SplitStrategy) -> Automaton:
    def transition(direction: int, phase: int, symbol: int) -> tuple[int, bool]:
        if symbol == _NO_VISIT:
            return _STATES.index((direction, phase)), False
        next_state = _next_state(direction, phase, symbol, strategy)
        starts_trip = phase == _CLOSING or direction == NO_DIRECTION != next_state[0]
        return _STATES.index(next_state), starts_trip

    return Automaton(
        [[transition(*state, symbol) for state in _STATES] for symbol in _SYMBOLS]
    )


def split_sessions(
    visits: OrderedGroups,
    lines: LookupTable,
    strategy: SplitStrategy = SplitStrategy.RESTART,
    earlier_trips: str = "0",
    last_direction: str = str(NO_DIRECTION),
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return one row per session segment, with the ``stays`` needed for matching, including any extra stay ``fields``.

    ``trip_no`` is 0 for the segment before the first trip. Parked buses that share a tracker id never leave
    that segment, so only its last stay is kept. A trip that ``is_closed`` shares its last stay with the next
    trip; a session's last trip is still open, and ends with the session's last visit. A reversal doesn't end a trip,
    so in a session too large for one task, each trip is pruned to the stays that determine its match.

    A session can be resumed from its last segment's ``resume_visit``, the last visit whose outcome is final. Pass
    the number of finished trips as ``earlier_trips`` and that segment's direction as ``last_direction``, both as
    SQL expressions over the group keys.
    """
    num_phases = len(_PHASES)
    initial_phase_sql = f"IF({last_direction} = {NO_DIRECTION}, {_READING}, {_CLOSING})"
    initial_state_sql = (
        f"({last_direction} - {NO_DIRECTION}) * {num_phases} + {initial_phase_sql}"
    )
    symbols = visits.where("opens OR next_m IS NOT NULL").with_columns(
        symbol=f"IF(opens, coalesce(trend, {_NO_TREND}), {_NO_VISIT})"
    )
    fields = ["visit_no", "cell", "left_ms", *fields]
    finalized_visit_sql = f"last_visit - int(state % {num_phases} != {_PASSING_OVER})"
    return (
        cut(
            symbols,
            _build_automaton(strategy),
            initial_state_sql,
            fields,
            whole_from=1,
            thin=lambda parts: _prune_trip_parts(parts, lines),
        )
        .selectExpr(
            "*",
            "int(members[0].visit_no) AS first_visit",
            "int(element_at(members, -1).visit_no) AS last_visit",
        )
        .selectExpr(
            *SESSION_KEY,
            f"int(IF(piece_no = 0, 0, {earlier_trips} + piece_no)) AS trip_no",
            f"int(state DIV {num_phases}) + {NO_DIRECTION} AS direction",
            f"piece_no > 0 AND state % {num_phases} = {_CLOSING} AS is_closed",
            "first_visit",
            "last_visit",
            f"greatest({finalized_visit_sql}, IF(piece_no = 0, 1, first_visit)) AS resume_visit",
            "members[0].t_ms AS start_ms",
            "element_at(members, -1).t_ms AS end_ms",
            "members AS stays",
        )
    )


def _last_stay_per_stop_sql(stays: str, stops: str) -> str:
    """Return SQL for the last ``stay`` and its ``stop_name`` in each run of stays at the same name in a stop list.

    Only those stays become hits. A stop list can't match a trip with two more hits than the list has stops, so longer
    sequences are truncated. One extra hit is kept, because the last one may turn out not to end its run.
    """
    stop_name_sql = f"get({stops}, size({stops}) - int(array_position(reverse({stops}.cell), stay.cell))).stop_name"
    matched_stays_sql = f"filter(transform({stays}, stay -> struct(stay, {stop_name_sql} AS stop_name)), hit -> hit.stop_name IS NOT NULL)"
    run_ends_sql = "filter(seen, (hit, i) -> hit.stop_name IS DISTINCT FROM get(seen, i + 1).stop_name)"
    return f"slice(transform(array({matched_stays_sql}), seen -> {run_ends_sql})[0], 1, size({stops}) + 3)"


def _prune_trip_parts(parts: DataFrame, lines: LookupTable) -> DataFrame:
    """For each trip part and each stop list of its line, keep only the ``members`` that determine the match."""
    trip_keys = [*SESSION_KEY, "piece_no"]
    window = f"PARTITION BY {', '.join(trip_keys)}, list_no ORDER BY {BLOCK_COLUMN}"
    run_continues = f"try_element_at(hits, -1).stop_name = lead(get(hits, 0).stop_name) IGNORE NULLS OVER ({window})"
    return (
        lookup_join(
            parts, lines.reshaped(lambda df: df.select("line_no", "lists")), ["line_no"]
        )
        .selectExpr("*", "posexplode(lists) AS (list_no, stops)")
        .withColumns(
            {
                "hits": expr(_last_stay_per_stop_sql("members", "stops")),
                "stop_count": size("stops"),
            }
        )
        .drop("members", "lists", "stops")
        .repartition(*trip_keys)
        .withColumn(
            "hits", expr(f"slice(hits, 1, size(hits) - IF({run_continues}, 1, 0))")
        )
        .withColumn(
            "earlier_hits", expr(f"sum(size(hits)) OVER ({window}) - size(hits)")
        )
        .withColumn(
            "members", expr("IF(earlier_hits < stop_count + 2, hits.stay, NULL)")
        )
    )


def prune_stays(trips: DataFrame, lines: LookupTable) -> DataFrame:
    """Prune the ``stays`` of partial trips to those that can affect a match, however the trips continue."""
    relevant_stays_sql = f"flatten(transform(lists, stops -> {_last_stay_per_stop_sql('stays', 'stops')}.stay))"
    with_stop_lists = lookup_join(
        trips, lines.reshaped(lambda df: df.select("line_no", "lists")), ["line_no"]
    )
    return with_stop_lists.withColumn(
        "stays", expr(f"sort_array(array_distinct({relevant_stays_sql}))")
    ).drop("lists")


def first_ping_sql(stay: str) -> str:
    """Return SQL for a stay's first ping, as a struct that sorts in ping order."""
    return f"struct({', '.join(f'{stay}.{name}' for name in PING_ORDER)})"


def build_trips(session_segments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per session segment, with its first and last ping, its ``passes`` and any ``extra_columns``.

    A pass is a stop cell and the timestamp of the last ping of a stay there. The last stay is truncated: only
    its first ping belongs to the trip.
    """
    departure_ms_sql = "IF(i + 1 < size(stays), stay.left_ms, stay.t_ms)"
    return session_segments.selectExpr(
        *TRIP_EXTENT_COLUMNS,
        *extra_columns,
        f"{first_ping_sql('stays[0]')} AS first_ping",
        f"{first_ping_sql('element_at(stays, -1)')} AS last_ping",
        f"transform(stays, (stay, i) -> struct(stay.cell, {departure_ms_sql} AS t_ms)) AS passes",
    )


def closed_trips(session_segments: DataFrame, include_open: bool = False) -> DataFrame:
    """Return the finished trips, plus each session's unfinished last trip if ``include_open`` is set."""
    return build_trips(
        session_segments.where(
            f"is_closed OR {IS_OPEN}" if include_open else "is_closed"
        )
    )


def open_trips(session_segments: DataFrame) -> DataFrame:
    """Return each session's unfinished last trip, with the number of finished trips before it."""
    return session_segments.where(IS_OPEN).selectExpr(
        *SESSION_KEY,
        "direction",
        "first_visit",
        "last_visit",
        "start_ms",
        "end_ms",
        "trip_no - 1 AS closed_trips",
    )


def trip_points(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each trip's pings from first to last inclusive, numbered by ``point_no``.

    Each trip's start and end markers sort just before the pings they refer to, and the latest marker
    is forward-filled onto the following rows. The end marker is emitted in place of the last ping, so
    that ping can also start the next trip.
    """
    end_kind, start_kind, ping_kind = range(3)
    trip_sql = "struct(session_ms, trip_no, line_no, direction)"
    markers = trips.selectExpr(
        "monitor_id",
        f"""inline(array(
            struct(first_ping.t_ms, first_ping.lon, first_ping.lat, {start_kind} AS kind, {trip_sql} AS trip),
            struct(last_ping.t_ms, last_ping.lon, last_ping.lat, {end_kind} AS kind, NULL AS trip)))""",
    )
    timeline = pings.selectExpr(*PING_COLUMNS, f"{ping_kind} AS kind").unionByName(
        markers, allowMissingColumns=True
    )
    return (
        OrderedGroups.of(timeline, ["monitor_id"], [*PING_ORDER, "kind"])
        .window(place=row_number())
        .window(marker=before(f"IF(kind = {ping_kind}, NULL, struct(trip, place))"))
        .rows.where(f"kind != {start_kind} AND marker.trip IS NOT NULL")
        .selectExpr(
            "monitor_id",
            "marker.trip.session_ms",
            "marker.trip.trip_no",
            "int(place - marker.place) AS point_no",
            "marker.trip.line_no",
            "marker.trip.direction",
            "lon",
            "lat",
            "t_ms",
        )
    )
