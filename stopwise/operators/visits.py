"""Visits: the sequence of stop cells on its line that a bus passes through during a session.

The pings are scanned once and aggregated into a timeline. Pings in stop cells are deduplicated and kept as
individual rows. Most pings fall elsewhere, and sessionization only needs their time span within each slot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stopwise.functions.geodesy import distance_m
from stopwise.functions.grid import cell_key_to_id, cell_ids_to_keys
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize_with_metrics
from stopwise.operators.ordered import OrderedGroups, after, before, running_sum, total
from stopwise.operators.sessions import starts_session_sql, with_slot
from stopwise.rules import Rules
from stopwise.sources.gps import PING_ORDER

BUS_KEY = ["monitor_id", "line_no"]
SESSION_KEY = ["monitor_id", "session_ms", "line_no"]

# Trend of the distance to the terminal over three consecutive visits.
NEARING, LEAVING, UNSTEADY = 0, 1, 2

_STOP_PING_COLUMNS = [
    "lon",
    "lat",
    "cell_key",
    "on_line",
    "terminal_lng",
    "terminal_lat",
]


def stop_cells(lines: DataFrame) -> LookupTable:
    """Build a lookup table with one row per line, holding the ``cell_keys`` of all its stops.

    Only the first ``visited_cells`` keys count as visits, and none do on a line without a terminal. The stop of
    a single-stop list does not count if it lies outside the line's cells, although a trip can still be matched
    to that list. At eight bytes per cell, this table can be broadcast even when the lines table is far too large.
    """
    cells = lines.select(
        "line_no",
        cell_ids_to_keys("array_union(cells, flatten(lists).cell)").alias("cell_keys"),
        expr("IF(terminal IS NULL, 0, size(cells)) AS visited_cells"),
        col("terminal.lng").alias("terminal_lng"),
        col("terminal.lat").alias("terminal_lat"),
    )
    row_bytes_sql = "64 + octet_length(line_no) + 8 * size(cell_keys)"
    return LookupTable(
        *materialize_with_metrics(cells, f"coalesce(sum({row_bytes_sql}), 0)")
    )


def build_timeline(
    pings: DataFrame, cells: LookupTable, rules: Rules, within_date: bool = False
) -> DataFrame:
    """Aggregate pings into one span per time slot, plus the distinct pings in the ``stop_cells``.

    The input must have ``line_no`` and ``cell_key``. A row with ``is_span`` summarizes all ``pings`` in a time
    slot, from ``t_ms`` to ``last_ms``. Its position is null, so it sorts before the slot's pings at stops.
    """
    flagged_pings = (
        lookup_join(pings, cells, ["line_no"], "left")
        .selectExpr("*", "array_position(cell_keys, cell_key) AS cell_no")
        .selectExpr("*", "IF(cell_no > 0, cell_no <= visited_cells, NULL) AS on_line")
    )
    return (
        with_slot(flagged_pings, rules.session_gap_ms, within_date)
        .selectExpr(
            "*",
            "explode(IF(on_line IS NULL, array(true), array(true, false))) AS is_span",
        )
        .selectExpr(
            *BUS_KEY,
            "t_ms",
            "is_span",
            "IF(is_span, slot_ms, t_ms) AS key_ms",
            *(f"IF(is_span, NULL, {name}) AS {name}" for name in _STOP_PING_COLUMNS),
        )
        .groupBy(*BUS_KEY, "is_span", "key_ms", *_STOP_PING_COLUMNS)
        .agg(
            F.min("t_ms").alias("t_ms"),
            F.max("t_ms").alias("last_ms"),
            count("*").alias("pings"),
        )
        .withColumn("cell", cell_key_to_id("cell_key"))
        .drop("key_ms", "cell_key")
    )


def order_timeline(
    timeline: DataFrame, tracker_sizes: DataFrame | None = None
) -> OrderedGroups:
    """Order the timeline per bus, materializing it unless the record ``count`` per tracker is provided."""
    return OrderedGroups.of(timeline, BUS_KEY, PING_ORDER, sizes=tracker_sizes)


def find_stays(
    timeline: OrderedGroups,
    rules: Rules,
    within_date: bool = False,
    inherited: Sequence[str] = (),
) -> OrderedGroups:
    """Sessionize a timeline and keep only the first of consecutive pings in the same cell.

    Each remaining ping represents a stay, and ``previous_ms`` is the end time of the previous stay. A stay
    ``opens`` a visit unless the bus is returning to a cell without having entered another of the line's cells.
    The ``inherited`` columns are taken from each session's first span and added to the grouping keys.
    """
    session_columns = {"session_ms": "t_ms"} | {name: name for name in inherited}
    session_fields_sql = ", ".join(
        f"{column} AS {name}" for name, column in session_columns.items()
    )
    new_session_sql = starts_session_sql(
        "t_ms", "previous_span_ms", rules.session_gap_ms, within_date
    )
    return (
        timeline.window(
            previous_cell=before("IF(is_span, '', cell)"),
            previous_ms=before("IF(is_span, NULL, t_ms)"),
            previous_span_ms=before("IF(is_span, last_ms, NULL)"),
        )
        .where("is_span OR cell != previous_cell")
        .with_columns(starts=f"is_span AND {new_session_sql}")
        .window(
            session=before(f"IF(starts, struct({session_fields_sql}), NULL)"),
            visited_cell=before("CASE WHEN starts THEN '' WHEN on_line THEN cell END"),
        )
        .with_columns(
            opens="NOT is_span AND on_line AND cell != visited_cell",
            **{
                name: f"IF(starts, {column}, session.{name})"
                for name, column in session_columns.items()
            },
        )
        .within(*session_columns)
    )


def find_visits(stays: OrderedGroups, rules: Rules) -> OrderedGroups:
    """Assign a ``visit_no`` to each stay and drop sessions with too few pings.

    A stay that opens a visit has ``terminal_m``, the distance from its ping to the terminal, and the
    ``trend`` of that distance across the previous, current and next visits. ``left_ms`` is the time
    of a stay's last ping, or null for the session's last stay.
    """
    terminal_distance = distance_m("lon", "lat", "terminal_lng", "terminal_lat")
    return (
        stays.map(lambda df: df.withColumn("terminal_m", terminal_distance))
        .window(
            session_pings=total("IF(is_span, pings, 0)"),
            visit_no=running_sum("int(opens)"),
            previous_m=before("IF(opens, terminal_m, NULL)"),
            next_m=after("IF(opens, terminal_m, NULL)"),
            left_ms=after("IF(is_span, NULL, previous_ms)"),
        )
        .where(f"NOT is_span AND session_pings >= {rules.min_session_pings}")
        .with_columns(trend=f"""CASE
                WHEN NOT opens OR previous_m IS NULL OR next_m IS NULL THEN NULL
                WHEN previous_m > terminal_m AND terminal_m > next_m THEN {NEARING}
                WHEN previous_m < terminal_m AND terminal_m < next_m THEN {LEAVING}
                ELSE {UNSTEADY} END""")
    )


def visit_trends(visits: OrderedGroups) -> DataFrame:
    """Return one row per visit, where ``sign`` is the trend across that visit and the next two."""
    trends = visits.where("opens").window(sign=after("trend")).rows
    return trends.selectExpr(
        "monitor_id",
        "session_ms",
        "int(visit_no) AS visit_no",
        "line_no",
        "cell",
        "t_ms",
        "terminal_m",
        "sign",
    )
