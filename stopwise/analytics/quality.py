"""Trip matching metrics and checks for the data quality issues that cause match failures."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, expr, lit

from stopwise.functions.grid import cell_id, cell_key
from stopwise.operators import sessions
from stopwise.operators.joins import LookupTable, lookup_join, union
from stopwise.operators.lineage import materialize, materialize_with_metrics
from stopwise.operators.matching import (
    MATCH_METHODS,
    RUNS_SQL,
    match_trips,
    with_arrivals,
)
from stopwise.operators.network import STOP_LIST_KEY, is_usable_stop, listed_stops
from stopwise.operators.ordered import repartition_by_keys, max_group_rows
from stopwise.operators.trips import IS_OPEN, TRIP_ID_COLUMNS, build_trips
from stopwise.plans.network import Network
from stopwise.plans.trips import TripPlan

FUNNEL_STAGES = (
    "invalid",
    "short_session",
    "no_line",
    "no_terminal",
    "outside_trip",
    "unmatched",
    "matched",
)


def compute_match_quality(timed_trips: DataFrame) -> DataFrame:
    """Count each line's trips by match method, including unmatched trips."""
    return timed_trips.groupBy("line_no").agg(
        count("*").alias("trips"),
        *(
            expr(f"count_if(method = '{method}') AS {method}_trips")
            for method in MATCH_METHODS
        ),
        expr("count_if(method IS NULL) AS unmatched_trips"),
        expr(f"count_if(array_size({RUNS_SQL}) = 0) AS without_runs"),
        expr("count_if(method IS NULL) / count(*) AS failure_rate"),
    )


def ping_funnel(records: DataFrame, plan: TripPlan) -> DataFrame:
    """Count the records dropped at each stage and the records that end up in a matched trip.

    ``plan`` must be built from the pings in ``records``. Each union branch counts the records that reach
    a stage, and the drop counts are the differences between consecutive stages.
    """
    plan.keep("pings", "trips")
    counts = union(
        records.selectExpr("count(*) AS stored"),
        plan.pings.selectExpr("count(*) AS valid"),
        _count_session_pings(plan),
        _count_trip_pings(plan),
    )
    stages = (
        "stored",
        "valid",
        "in_session",
        "with_line",
        "with_terminal",
        "in_trip",
        "in_match",
    )
    totals = [f"coalesce(sum({stage}), 0)" for stage in stages]
    outcome_exprs = (
        f"struct({stage_no} AS stage, '{outcome}' AS outcome, {total} - {next_total} AS records)"
        for stage_no, (outcome, total, next_total) in enumerate(
            zip(FUNNEL_STAGES, totals, [*totals[1:], "0"], strict=True), 1
        )
    )
    return counts.selectExpr(
        f"array({', '.join(outcome_exprs)}) AS outcomes"
    ).selectExpr("inline(outcomes)")


def _count_session_pings(plan: TripPlan) -> DataFrame:
    sessions_with_line = plan.network.with_line(
        sessions.sessions(plan.pings, plan.rules), "left"
    )
    return lookup_join(
        sessions_with_line, plan.network.lines, ["line_no"], "left"
    ).selectExpr(
        "pings AS in_session",
        "IF(line_no IS NULL, 0, pings) AS with_line",
        "IF(terminal IS NULL, 0, pings) AS with_terminal",
    )


def _count_trip_pings(plan: TripPlan) -> DataFrame:
    """Count pings in trips and in matched trips.

    Consecutive trips share a boundary ping. It gets its own segment so that it is counted once,
    and is considered matched if either trip is.
    """
    segments_sql = """inline(array(
        struct(2 * trip_no AS stretch, 1L AS size),
        struct(2 * trip_no + 1 AS stretch, points - 2 AS size),
        struct(2 * trip_no + 2 AS stretch, 1L AS size)))"""
    return (
        plan.points.groupBy(*TRIP_ID_COLUMNS)
        .agg(count("*").alias("points"))
        .join(plan.matches.select(*TRIP_ID_COLUMNS, "method"), TRIP_ID_COLUMNS)
        .selectExpr("monitor_id", "session_ms", "method", segments_sql)
        .groupBy("monitor_id", "session_ms", "stretch")
        .agg(
            F.max("size").alias("in_trip"),
            expr("max(IF(method IS NULL, 0, size)) AS in_match"),
        )
    )


def audit_stop_table(network: Network) -> DataFrame:
    """Count each line's data quality issues in the stop and fleet tables that make matching drop or misplace buses."""
    checks = {
        "repeated_seq": "sum(entries - 1)",
        "seq_gap": "count_if(next.stop_seq - bigint(stop_seq) > 1)",
        "hidden_stop": "count(*) - count(DISTINCT cell)",
        "repeated_name": "count_if(next.stop_name = stop_name)",
        "single_stop": "count_if(stop_count = 1)",
    }
    issue_counts = network.stops.groupBy(*STOP_LIST_KEY).agg(
        *(expr(sql).alias(issue) for issue, sql in checks.items())
    )
    rows_by_issue = {
        "unusable_row": network.bus_stops.where(
            col("line_no").isNotNull() & ~is_usable_stop()
        ),
        "no_terminal": network.lines.rows.where("terminal IS NULL"),
        "no_stops": lookup_join(
            network.trackers.rows, network.lines, ["line_no"], "left_anti"
        ),
    }
    return (
        union(
            issue_counts.unpivot("line_no", list(checks), "issue", "cases"),
            *(
                df.selectExpr("line_no", f"'{issue}' AS issue", "1L AS cases")
                for issue, df in rows_by_issue.items()
            ),
        )
        .groupBy("line_no", "issue")
        .agg(F.sum("cases").alias("cases"))
        .where("cases > 0")
    )


class _MultiGridNetwork(Network):
    """A network that replicates each line per cell size, prefixing ``line_no`` with ``<size>:``."""

    def __init__(self, network: Network, sizes_m: Sequence[int]):
        super().__init__(network.bus_stops, network.bus_fleet, network.cell_size_m)
        self.sizes_m = sizes_m

    @cached_property
    def listed_stops(self) -> DataFrame:
        stops = self._on_each_grid(listed_stops(self.bus_stops, self.cell_size_m))
        return stops.withColumn("cell", cell_id("lng", "lat", "size_m"))

    def place(self, pings: DataFrame) -> DataFrame:
        return self._on_each_grid(self.with_line(pings)).withColumn(
            "cell_key", cell_key("lon", "lat", "size_m")
        )

    def _on_each_grid(self, df: DataFrame) -> DataFrame:
        replicated = df.withColumn("size_m", explode(lit(list(self.sizes_m))))
        return replicated.withColumn("line_no", concat_ws(":", "size_m", "line_no"))


def _build_multi_grid_pieces(multi_grid: Network, plan: TripPlan) -> DataFrame:
    """Build the plan's session pieces for every cell size.

    Pings are normally repartitioned by tracker before being replicated per grid, so the copies need no shuffle.
    Only the pings of skewed trackers, which have too many for one task, are replicated before shuffling.
    """
    ping_counts = plan.tracker_sizes
    if ping_counts is None:
        ping_counts = plan.keep("pings").pings.groupBy("monitor_id").count()
    ping_counts, total = materialize_with_metrics(
        ping_counts, "coalesce(sum(count), 0)"
    )
    is_skewed = col("count") > max_group_rows(ping_counts)
    skewed, skewed_count = LookupTable.observing(
        ping_counts.where(is_skewed), "count(*)"
    )
    unskewed_pings = repartition_by_keys(
        lookup_join(plan.pings, skewed, ["monitor_id"], "left_anti"),
        ["monitor_id"],
        total,
    )
    pieces = TripPlan(
        unskewed_pings,
        multi_grid,
        plan.rules,
        tracker_sizes=ping_counts.where(~is_skewed),
    ).pieces
    if not skewed_count:
        return pieces
    return union(
        pieces,
        TripPlan(
            lookup_join(plan.pings, skewed, ["monitor_id"], "left_semi"),
            multi_grid,
            plan.rules,
        ).pieces,
    )


def sweep_cell_sizes(
    plan: TripPlan, sizes_m: Sequence[int] = (50, 100, 200)
) -> DataFrame:
    """Count the output rows of each matching stage for each cell size, in a single pass over the pings."""
    multi_grid = _MultiGridNetwork(plan.network, sizes_m)
    pieces = materialize(
        build_trips(_build_multi_grid_pieces(multi_grid, plan), "is_closed").drop(
            "first_ping", "last_ping"
        )
    )
    trips = pieces.where(
        f"is_closed OR {IS_OPEN}" if plan.rules.keep_open else "is_closed"
    )
    timed_trips = with_arrivals(
        match_trips(trips, multi_grid.lines), plan.rules.max_hop_s
    )
    cell_size_sql = "int(substring_index(line_no, ':', 1)) AS size_m"
    observed_count_sql = (
        "size(filter(arrivals, arrival -> arrival.source = 'observed'))"
    )
    counts = union(
        plan.pings.sparkSession.range(1).select(
            explode(lit(list(sizes_m))).alias("size_m")
        ),
        pieces.selectExpr(
            cell_size_sql,
            "last_visit - IF(trip_no = 0, 0, first_visit) AS visits",
            "int(is_closed) AS trips",
        ),
        timed_trips.where("arrivals IS NOT NULL").selectExpr(
            cell_size_sql,
            "1 AS matched_trips",
            f"{observed_count_sql} AS observed_arrivals",
            f"size(arrivals) - {observed_count_sql} AS inferred_arrivals",
            f"size({RUNS_SQL}) AS runs",
        ),
    )
    return (
        counts.groupBy("size_m")
        .agg(*(F.sum(name).alias(name) for name in counts.columns[1:]))
        .fillna(0)
    )


def compute_detection_rates(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute the observed, filled and extrapolated arrival counts and the detection rate for every listed stop."""
    stop_key = [*STOP_LIST_KEY, "stop_seq"]
    counts = arrivals.groupBy(*stop_key).agg(
        expr("count_if(source = 'observed') AS observed"),
        expr("count_if(source = 'filled') AS filled"),
        expr("count_if(source IN ('head', 'tail')) AS extrapolated"),
        expr("count_if(source = 'observed') / count(*) AS detection_rate"),
    )
    return (
        stops.select(*stop_key, "stop_name")
        .join(counts, stop_key, "left")
        .fillna(0, ["observed", "filled", "extrapolated"])
    )
