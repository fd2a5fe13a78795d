"""Match trips to their line's ordered stops, and derive arrivals and link runs.

Each trip is a single row with its passes, hits and arrivals stored as arrays, so no step needs a shuffle or a sort. Row
size is bounded: a trip either comes from a session that fits in one task, or keeps only the passes that affect its match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stopwise.functions.evaluation import computed_once
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.network import BACK, ONE_WAY, OUTWARD, STOP_LIST_KEY
from stopwise.operators.trips import TRIP_KEY, TRIP_ID_COLUMNS

LINK_KEY = ["line_no", "from_stop", "to_stop"]
MATCH_METHODS = ("direct", "reversed", "single")

# SQL for a matched trip's runs: pairs of consecutive arrivals at adjacent stops.
RUNS_SQL = """filter(
    zip_with(arrivals, slice(arrivals, 2, size(arrivals)), (a, b) -> struct(a AS origin, b AS target)),
    run -> run.target.stop_seq = run.origin.stop_seq + 1L)"""


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _candidate_stop_lists(lines: DataFrame) -> DataFrame:
    """Return the ``first_list`` and ``second_list`` to try for each line and trip ``heading``, null if absent."""

    def stop_list_sql(direction: str, method: str) -> str:
        struct_sql = f"""struct(
            {direction} AS direction,
            {method} AS method,
            transform(stops, (stop, i) -> struct(i AS place, stop.stop_seq, stop.stop_name)) AS stops,
            reverse(stops.cell) AS cells_from_end)"""
        return f"get(transform(filter(lists, stops -> stops[0].direction = {direction}), stops -> {struct_sql}), 0)"

    return (
        lines.selectExpr(
            "line_no", "lists", f"explode(array({OUTWARD}, {BACK})) AS heading"
        )
        .selectExpr(
            "*", "array_contains(flatten(lists).direction, heading) AS is_listed"
        )
        .selectExpr(
            "line_no",
            "heading",
            stop_list_sql(
                f"IF(is_listed, heading, {ONE_WAY})",
                "IF(is_listed, 'direct', 'single')",
            )
            + " AS first_list",
            stop_list_sql("IF(is_listed, 1 - heading, NULL)", "'reversed'")
            + " AS second_list",
        )
    )


def _match_stop_list_sql(stop_list: str) -> str:
    """Build SQL that returns a stop list and the trip's ``hits`` on it, or null if the trip doesn't match."""
    # Search in reverse so that the last stop is used when several share a cell.
    stop_sql = f"get({stop_list}.stops, size({stop_list}.stops) - int(array_position({stop_list}.cells_from_end, p.cell)))"
    raw_hits_sql = f"filter(transform(passes, p -> struct({stop_sql} AS stop, p.t_ms)), hit -> hit.stop IS NOT NULL)"
    deduplicated_hits_sql = "filter(seen, (hit, i) -> hit.stop.stop_name IS DISTINCT FROM get(seen, i + 1).stop.stop_name)"
    out_of_order_sql = "filter(hits, (hit, i) -> i + 2 < size(hits) AND hit.stop.place >= hits[i + 1].stop.place)"
    match_sql = f"IF(size(hits) > 0 AND size({out_of_order_sql}) = 0, struct({stop_list} AS list, hits AS hits), NULL)"
    return _let_sql(
        "hits", _let_sql("seen", raw_hits_sql, deduplicated_hits_sql), match_sql
    )


def match_trips(trips_df: DataFrame, lines: LookupTable) -> DataFrame:
    """Return one row per trip with its matching stop list and ``hits``, or nulls if no list matches.

    A trip is tried against the list for its own direction (``direct``), then the opposite direction
    (``reversed``). If its direction has no list, it falls back to the one-way list (``single``). A list
    matches if the stop sequence increases at every step but the last, where the bus may already have turned.
    Each stop uses the timestamp of its last ping.
    """
    trip_passes_df = trips_df.selectExpr(*TRIP_KEY, "direction AS heading", "passes")
    return (
        lookup_join(
            trip_passes_df,
            lines.reshaped(_candidate_stop_lists),
            ["line_no", "heading"],
        )
        .transform(
            computed_once,
            match=expr(
                f"coalesce({_match_stop_list_sql('first_list')}, {_match_stop_list_sql('second_list')})"
            ),
        )
        .selectExpr(
            *TRIP_KEY,
            "match.list.direction",
            "match.list.method",
            "match.list.stops",
            "match.hits",
        )
    )


def with_arrivals(matches_df: DataFrame, max_hop_s: int) -> DataFrame:
    """Add ``arrivals`` to each match: an array of stop times, each tagged with its ``source``.

    Stops missed between two hits are linearly interpolated (``filled``). The trip is extrapolated to the start
    (``head``) and end (``tail``) of its stop list using its first and last hop durations. Hops of ``max_hop_s``
    or more are not used for estimates. If the last hit goes backwards, it replaces the previous one. Times
    are spaced by stop sequence number but generated only for listed stops, so gaps in the numbering add no
    overhead. The stop list itself is dropped, leaving only its ``stop_count`` and ``first_seq``.
    """

    def null_if_too_long(gap_ms: str) -> str:
        return f"IF({gap_ms} < {max_hop_s * 1000}, {gap_ms}, NULL)"

    def arrival_sql(stop: str, leg: str, hop_ms: str, source: str) -> str:
        t_ms = f"{leg}.t_ms + ({stop}.stop_seq - {leg}.stop_seq) * {hop_ms}"
        return f"struct({stop}.stop_seq, {stop}.stop_name, {t_ms} AS t_ms, {source} AS source)"

    # A leg connects one hit to the next. Its hop_ms is set only if the stops in between should be interpolated.
    seq_delta_sql = "(b.stop.stop_seq - bigint(a.stop.stop_seq))"
    legs_sql = f"""filter(
        zip_with(hits, slice(hits, 2, size(hits)), (a, b) -> struct(
            a.stop.place, bigint(a.stop.stop_seq) AS stop_seq, a.t_ms, b.stop.place AS next_place, {seq_delta_sql} AS rise,
            IF({seq_delta_sql} > 1, {null_if_too_long(f"(b.t_ms - a.t_ms) DIV {seq_delta_sql}")}, NULL) AS hop_ms)),
        leg -> leg.rise IS NULL OR leg.rise > 0)"""
    leg_arrival_sql = arrival_sql(
        "stops[i]",
        "leg",
        "coalesce(leg.hop_ms, 0)",
        "IF(i = leg.place, 'observed', 'filled')",
    )
    body_sql = f"""flatten(transform(legs, leg -> transform(
        sequence(leg.place, IF(leg.hop_ms IS NULL, leg.place, leg.next_place - 1)), i -> {leg_arrival_sql})))"""
    head_sql = f"""transform(
        filter(stops, stop -> head_ms IS NOT NULL AND stop.place < first_leg.place AND stop.stop_seq >= 1),
        stop -> {arrival_sql("stop", "first_leg", "head_ms", "'head'")})"""
    tail_sql = f"""transform(
        filter(stops, stop -> tail_ms IS NOT NULL AND stop.place > last_leg.place),
        stop -> {arrival_sql("stop", "last_leg", "tail_ms", "'tail'")})"""
    first_hop_ms = "coalesce(first_leg.hop_ms, get(legs, 1).t_ms - first_leg.t_ms)"
    last_hop_ms = "last_leg.t_ms - leg_before.t_ms - coalesce(leg_before.hop_ms * (leg_before.rise - 1), 0)"
    return (
        matches_df.selectExpr("*", f"{legs_sql} AS legs")
        .selectExpr(
            "*",
            "legs[0] AS first_leg",
            "element_at(legs, -1) AS last_leg",
            "try_element_at(legs, -2) AS leg_before",
        )
        .selectExpr(
            "*",
            f"{null_if_too_long(first_hop_ms)} AS head_ms",
            f"{null_if_too_long(last_hop_ms)} AS tail_ms",
        )
        .transform(
            computed_once, arrivals=expr(f"{head_sql} || {body_sql} || {tail_sql}")
        )
        .selectExpr(
            *(column for column in matches_df.columns if column != "stops"),
            "array_size(stops) AS stop_count",
            "stops[0].stop_seq AS first_seq",
            "arrivals",
        )
    )


def _explode_with_index(
    matches_df: DataFrame, array_sql: str, index_col: str, columns: Sequence[str]
) -> DataFrame:
    """Explode an array into one row per ``item``, with the trip ID, a one-based index and the given columns."""
    exploded_df = matches_df.selectExpr(
        "*", f"posexplode({array_sql}) AS (item_index, item)"
    )
    return exploded_df.selectExpr(
        *TRIP_ID_COLUMNS, f"item_index + 1 AS {index_col}", *columns
    )


def stop_hits(matches_df: DataFrame) -> DataFrame:
    """Return one row per stop at which a matched trip was observed."""
    columns = [
        *STOP_LIST_KEY,
        "method",
        "item.stop.stop_seq",
        "item.stop.stop_name",
        "item.t_ms",
    ]
    return _explode_with_index(matches_df, "hits", "hit_no", columns)


def stop_arrivals(timed_trips_df: DataFrame) -> DataFrame:
    """Return one row per observed or estimated arrival at a stop."""
    return _explode_with_index(
        timed_trips_df, "arrivals", "arrival_no", [*STOP_LIST_KEY, "item.*"]
    )


def link_runs(timed_trips_df: DataFrame) -> DataFrame:
    """Return one run per pair of consecutive arrivals at adjacent stops, flagged ``observed`` if both arrivals were."""
    columns = [
        *STOP_LIST_KEY,
        "item.origin.stop_seq AS from_seq",
        "item.origin.stop_name AS from_stop",
        "item.target.stop_name AS to_stop",
        "item.origin.t_ms AS from_ms",
        "item.target.t_ms AS to_ms",
        "item.target.t_ms - item.origin.t_ms AS duration_ms",
        "item.origin.source = 'observed' AND item.target.source = 'observed' AS observed",
    ]
    return _explode_with_index(timed_trips_df, RUNS_SQL, "run_no", columns)


def stop_events(timed_trips_df: DataFrame) -> DataFrame:
    """Return an event for each time a trip passes a stop, keyed by the previous stop.

    Each run emits an event at its end, and another at its start unless the previous run ended
    there. A trip's first event has an empty ``prev_stop``.
    """
    prev_stop_sql = "coalesce(get(runs, i - 1).origin.stop_name, '')"
    start_event_sql = (
        f"struct({prev_stop_sql} AS prev_stop, run.origin.stop_name, run.origin.t_ms)"
    )
    end_event_sql = "struct(run.origin.stop_name AS prev_stop, run.target.stop_name, run.target.t_ms)"
    is_contiguous_sql = "get(runs, i - 1).target.stop_name = run.origin.stop_name"
    events_sql = f"flatten(transform(runs, (run, i) -> IF({is_contiguous_sql}, array({end_event_sql}), array({start_event_sql}, {end_event_sql}))))"
    return _explode_with_index(
        timed_trips_df,
        _let_sql("runs", RUNS_SQL, events_sql),
        "event_no",
        ["line_no", "item.*"],
    )
