"""Per-vehicle reports: mileage, off-route episodes, tracker health and line inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from stopwise.functions.geodesy import distance_m
from stopwise.functions.grid import is_on_grid, cell_id_to_key
from stopwise.functions.times import HOUR_MS, MINUTE_MS, utc_date
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize
from stopwise.operators.ordered import OrderedGroups, before, row_number, running_sum
from stopwise.operators.visits import BUS_KEY
from stopwise.plans.network import Network
from stopwise.sources.gps import PING_ORDER, decode_records

_TRACKER_DAY_KEY = ["monitor_id", "service_date"]


def compute_daily_mileage(steps: DataFrame, network: Network) -> DataFrame:
    """Compute the distance travelled per tracker and date, excluding GPS jumps."""
    totals = steps.groupBy("monitor_id", utc_date("t_ms").alias("service_date")).agg(
        count("*").alias("step_count"),
        count_if("is_jump").alias("jumps"),
        expr("sum(IF(is_jump, 0D, metres)) / 1000 AS km"),
        expr("sum(IF(is_jump, 0, elapsed_ms)) AS tracked_ms"),
    )
    return network.with_line(totals, "left").select(
        *_TRACKER_DAY_KEY, "line_no", "step_count", "jumps", "km", "tracked_ms"
    )


def off_route_episodes(
    snapped: DataFrame,
    max_offset_m: float = 150,
    max_gap_ms: int = HOUR_MS,
    min_pings: int = 4,
) -> DataFrame:
    """Find sequences of consecutive pings that are more than ``max_offset_m`` from their line."""
    offsets = snapped.select(
        *BUS_KEY,
        *PING_ORDER,
        distance_m("lon", "lat", "snap_lon", "snap_lat").alias("offset_m"),
    )
    same_episode_sql = (
        f"previous.offset_m > {max_offset_m} AND t_ms - previous.t_ms <= {max_gap_ms}"
    )
    episodes = (
        OrderedGroups.of(offsets, BUS_KEY, PING_ORDER)
        .window(previous=before("struct(t_ms, offset_m)"))
        .where(f"offset_m > {max_offset_m}")
        .window(stretch_no=running_sum(f"IF({same_episode_sql}, 0, 1)"))
        .rows.groupBy(*BUS_KEY, "stretch_no")
        .agg(
            F.min("t_ms").alias("start_ms"),
            F.max("t_ms").alias("end_ms"),
            count("*").alias("pings"),
            F.max("offset_m").alias("max_offset_m"),
        )
        .where(f"pings >= {min_pings}")
    )
    numbered = (
        OrderedGroups.of(episodes, BUS_KEY, ["stretch_no"])
        .window(episode_no=row_number())
        .rows
    )
    return numbered.select(
        "monitor_id",
        "episode_no",
        "line_no",
        "start_ms",
        "end_ms",
        "pings",
        "max_offset_m",
    )


def compute_tracker_health(
    records: DataFrame, late_after_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Count duplicate, invalid, off-grid, late and future-dated records per tracker and received date."""
    tracker_date_key = ["monitor_id", "received_date"]
    distinct_records = (
        decode_records(records.where("monitor_id != ''"), ["record_id", "received_at"])
        .select(
            "monitor_id",
            utc_date("unix_millis(received_at)").alias("received_date"),
            "record_id",
            *PING_ORDER,
            expr("reason IS NULL AS valid"),
            expr("unix_micros(received_at) - t_ms * 1000 AS lag_us"),
        )
        .groupBy(*tracker_date_key, *PING_ORDER, "valid", "record_id", "lag_us")
        .count()
    )
    ping_stats = distinct_records.groupBy(*tracker_date_key, *PING_ORDER, "valid").agg(
        F.sum("count").alias("stored_rows"),
        count("*").alias("records"),
        expr(f"count_if(valid AND lag_us > {late_after_ms * 1000}) AS late"),
        expr("count_if(valid AND lag_us < 0) AS ahead"),
    )
    return (
        ping_stats.withColumn("located", is_on_grid("lon", "lat"))
        .groupBy(*tracker_date_key)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("records").alias("records"),
            expr("sum(IF(valid, 0, records)) AS invalid"),
            expr("sum(IF(valid AND NOT located, records, 0)) AS unlocated"),
            expr("sum(IF(valid, records - 1, 0)) AS resent"),
            F.sum("late").alias("late"),
            F.sum("ahead").alias("ahead"),
        )
    )


def _build_line_index(cells: DataFrame, crowded_from: int) -> DataFrame:
    """Build a cell-to-line inverted index with ``line_size``, ``crowded_cells`` and the candidate flag ``nominates``.

    Crowded cells (at least ``crowded_from`` lines) are hot join keys: every tracker in one would pair with all its lines.
    Among lines with the same crowded cells, a tracker that overlaps only on crowded cells scores highest on the line with
    the fewest cells. Crowded cells therefore generate only that line as a candidate, and the result is still exact.
    """
    crowded_flags = cells.groupBy("cell").agg(
        expr(f"count(*) >= {crowded_from} AS is_crowded")
    )
    line_window = "PARTITION BY line_no"
    line_cells = lookup_join(cells, crowded_flags, ["cell"]).selectExpr(
        "*",
        f"count(*) OVER ({line_window}) AS line_size",
        f"sort_array(collect_list(IF(is_crowded, cell, NULL)) OVER ({line_window})) AS crowded_cells",
    )
    smallest_lines = line_cells.groupBy("crowded_cells").agg(
        expr("min(struct(line_size, line_no)).line_no AS smallest")
    )
    return lookup_join(line_cells, smallest_lines, ["crowded_cells"]).selectExpr(
        *line_cells.columns, "NOT is_crowded OR line_no = smallest AS nominates"
    )


def infer_lines(
    pings: DataFrame, network: Network, crowded_from: int = 32
) -> DataFrame:
    """Infer each tracker's line per date by Jaccard similarity between its visited stop cells and each line's.

    Candidates are generated by joining on cell, so lines with no overlap are never scored.
    """
    index = LookupTable.of(
        _build_line_index(
            network.cells.rows.withColumn("cell", cell_id_to_key("cell")), crowded_from
        )
    )
    ping_cells = network.with_cell_key(pings).select(
        "monitor_id",
        utc_date("t_ms").alias("service_date"),
        col("cell_key").alias("cell"),
    )
    visited_cells = materialize(
        lookup_join(ping_cells, index, ["cell"], "left_semi").distinct()
    )
    visited_cell_counts = visited_cells.groupBy(*_TRACKER_DAY_KEY).agg(
        count("*").alias("seen_size")
    )
    candidate_key = [*_TRACKER_DAY_KEY, "line_no", "line_size"]
    overlaps = (
        lookup_join(
            visited_cells,
            index.reshaped(lambda cells: cells.where("nominates")),
            ["cell"],
        )
        .groupBy(*candidate_key, "crowded_cells")
        .agg(expr("count_if(NOT is_crowded) AS shared_quiet"))
        .selectExpr("*", "explode_outer(crowded_cells) AS cell")
        .join(
            visited_cells.selectExpr("*", "true AS was_seen"),
            [*_TRACKER_DAY_KEY, "cell"],
            "left",
        )
        .groupBy(*candidate_key)
        .agg(expr("max(shared_quiet) + count(was_seen) AS shared_cells"))
    )
    best_matches = (
        lookup_join(overlaps, visited_cell_counts, _TRACKER_DAY_KEY)
        .selectExpr(
            "*", "shared_cells / (seen_size + line_size - shared_cells) AS score"
        )
        .groupBy(*_TRACKER_DAY_KEY)
        .agg(
            expr(
                "min_by(struct(line_no AS best_line, score, shared_cells), struct(-score, line_no)) AS best"
            )
        )
    )
    return network.with_line(best_matches, "left").selectExpr(
        *_TRACKER_DAY_KEY,
        "best.*",
        "line_no AS listed_line",
        "best.best_line <=> line_no AS agrees",
    )
