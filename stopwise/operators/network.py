"""Build the lookup tables for trip matching from the raw stop table and the fleet register.

Duplicate entries are pre-aggregated before the first shuffle. After deduplication, a line's size is bounded
by its route length, so all of its stops fit in a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    sort_array,
)

from stopwise.functions.grid import cell_id, is_on_grid
from stopwise.operators.joins import lookup_join

STOP_LIST_KEY = ["line_no", "direction"]
STOP_LIST_WINDOW = "PARTITION BY line_no, direction ORDER BY stop_seq"

# Direction codes of the stop table. A one-way or loop line has a single stop list.
OUTWARD, BACK, ONE_WAY = 0, 1, 2


def is_usable_stop() -> Column:
    """Return a predicate for stop rows that have all required fields and lie on the grid."""
    is_complete = expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in (*STOP_LIST_KEY, "stop_seq", "stop_name")
        )
    )
    return is_complete & is_on_grid("lng", "lat").eqNullSafe(True)


def listed_stops(bus_stops_df: DataFrame, cell_size_m: float) -> DataFrame:
    """Deduplicate stops to the latest valid entry per line, direction and ``stop_seq``, and add the grid cell.

    ``entries`` is the number of valid rows for that key before deduplication.
    """
    return (
        bus_stops_df.where(is_usable_stop())
        .groupBy(*STOP_LIST_KEY, "stop_seq")
        .agg(
            expr("max_by(struct(stop_name, lng, lat), stop_id) AS stop"),
            count("*").alias("entries"),
        )
        .selectExpr(*STOP_LIST_KEY, "stop_seq", "stop.*", "entries")
        .withColumn("cell", cell_id("lng", "lat", cell_size_m))
    )


def lines(stops_df: DataFrame) -> DataFrame:
    """Aggregate stops into one row per line.

    - ``lists``: the line's stop lists sorted by direction, each an ordered array of stops.
    - ``terminal``: the last stop of the first list whose direction isn't ``BACK``, or null if there is none.
    - ``cells``: the distinct cells of the line's stops, ignoring single-stop lists.
    """
    stop_sql = "struct(direction, stop_seq, stop_name, lng, lat, cell, entries)"
    stop_lists_sql = "transform(array_distinct(stops.direction), way -> filter(stops, stop -> stop.direction = way))"
    return (
        stops_df.groupBy("line_no")
        .agg(expr(f"sort_array(collect_list({stop_sql})) AS stops"))
        .selectExpr("line_no", f"{stop_lists_sql} AS lists")
        .selectExpr(
            "*",
            f"element_at(get(filter(lists, stops -> stops[0].direction != {BACK}), 0), -1) AS terminal",
            "array_distinct(flatten(filter(lists, stops -> size(stops) > 1)).cell) AS cells",
        )
    )


def explode_stops(lines: DataFrame) -> DataFrame:
    """Return one row per listed stop, with its zero-based ``place``, its list's ``stop_count`` and the ``next`` stop."""
    return (
        lines.selectExpr("line_no", "explode(lists) AS stops")
        .selectExpr("*", "posexplode(stops) AS (place, stop)")
        .selectExpr(
            "line_no",
            "stop.*",
            "place",
            "size(stops) AS stop_count",
            "get(stops, place + 1) AS next",
        )
    )


def cells_of(lines: DataFrame) -> DataFrame:
    """Return one row per ``line_no`` and stop ``cell``."""
    return lines.selectExpr("line_no", "explode(cells) AS cell")


def segments(stops_df: DataFrame) -> DataFrame:
    """Return the segments from each stop to its ``next`` stop, dropping the row for each list's last stop."""
    return stops_df.where("next IS NOT NULL")


def collect_stop_lists(stops_df: DataFrame) -> DataFrame:
    """Return one row per line and direction with its stops in order."""
    return stops_df.groupBy(*STOP_LIST_KEY).agg(
        expr("int(count(*)) AS stop_count"),
        expr(
            "sort_array(collect_list(struct(stop_seq, stop_name, lng, lat, cell))) AS stops"
        ),
    )


def find_terminals(stops_df: DataFrame) -> DataFrame:
    """Find the first and last stop of each line's main list: the lowest direction code other than ``BACK``."""
    return (
        stops_df.where(f"direction != {BACK}")
        .groupBy("line_no")
        .agg(
            F.min("direction").alias("direction"),
            expr(
                "min_by(struct(stop_name, lng, lat), struct(direction, stop_seq)) AS first"
            ),
            expr(
                "max_by(struct(stop_name, lng, lat), struct(-bigint(direction), stop_seq)) AS last"
            ),
        )
        .selectExpr(
            "line_no",
            "direction",
            "first.stop_name AS first_stop",
            "first.lng AS first_lng",
            "first.lat AS first_lat",
            "last.stop_name AS last_stop",
            "last.lng AS last_lng",
            "last.lat AS last_lat",
        )
    )


def cell_links(stops_df: DataFrame) -> DataFrame:
    """Return each line's directed links between cells, named after the last pair of stops on each link."""
    return (
        segments(stops_df)
        .groupBy(
            "line_no", col("cell").alias("from_cell"), col("next.cell").alias("to_cell")
        )
        .agg(
            expr(
                "max_by(struct(stop_name, next.stop_name AS next_name), struct(direction, stop_seq)) AS pair"
            )
        )
        .selectExpr(
            "line_no",
            "from_cell",
            "to_cell",
            "pair.stop_name AS from_stop",
            "pair.next_name AS to_stop",
        )
    )


def line_cells(lines: DataFrame) -> DataFrame:
    """Return one row per line and cell, with its stop names and the number of lines that share the cell."""
    stop_names_df = (
        explode_stops(lines)
        .where("stop_count > 1")
        .groupBy("line_no", "cell")
        .agg(sort_array(collect_set("stop_name")).alias("stop_names"))
    )
    line_counts_df = (
        cells_of(lines).groupBy("cell").agg(count("*").alias("lines_in_cell"))
    )
    return lookup_join(stop_names_df, line_counts_df, ["cell"]).select(
        "line_no", "cell", "stop_names", "lines_in_cell"
    )


def vehicle_lines(bus_fleet_df: DataFrame) -> DataFrame:
    """Map each tracker to one line, resolving conflicts with the lexicographically smallest line number."""
    return (
        bus_fleet_df.where("monitor_id != '' AND line_no IS NOT NULL")
        .groupBy("monitor_id")
        .agg(
            F.min("line_no").alias("line_no"),
            count_distinct("line_no").alias("line_count"),
            count("*").alias("buses"),
        )
    )
