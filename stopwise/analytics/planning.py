"""Service planning reports: service spans, observed timetables, service gaps and vehicle utilisation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
)

from stopwise.functions.times import DAY_MS, MINUTE_MS, floor_ms, utc_date, utc_hour
from stopwise.operators.headways import APPROACH_KEY, filter_same_service_date
from stopwise.operators.joins import lookup_join, union
from stopwise.operators.network import BACK, OUTWARD, STOP_LIST_KEY
from stopwise.operators.ordered import OrderedGroups, running_sum
from stopwise.operators.quantiles import percentiles
from stopwise.operators.trips import TRIP_ID_COLUMNS

_STOP_KEY = [*STOP_LIST_KEY, "stop_seq", "stop_name"]


def compute_service_spans(calls: DataFrame) -> DataFrame:
    """Compute the first and last departure of driven trips per stop and date, with arrival and tracker counts."""
    return calls.groupBy(*_STOP_KEY, utc_date("depart_ms").alias("service_date")).agg(
        F.min("depart_ms").alias("first_ms"),
        F.max("depart_ms").alias("last_ms"),
        count("*").alias("arrivals"),
        count_distinct("monitor_id").alias("buses"),
    )


def find_service_gaps(
    headways: DataFrame,
    factor: float = 3,
    min_ms: int = 10 * MINUTE_MS,
    min_waits: int = 5,
) -> DataFrame:
    """Find headways longer than ``factor`` times the stop's daily median, which suggest missing buses."""
    stop_day_key = [*APPROACH_KEY, "service_date"]
    same_day_headways = filter_same_service_date(headways)
    medians = percentiles(
        same_day_headways, stop_day_key, "wait_ms", {"median_ms": 50}
    ).where(col("n") >= min_waits)
    return (
        lookup_join(
            same_day_headways.where(col("wait_ms") >= min_ms), medians, stop_day_key
        )
        .where(col("wait_ms") > factor * col("median_ms"))
        .select(*stop_day_key, "arrival_ms", "wait_ms", "median_ms")
    )


def build_observed_timetable(drives: DataFrame) -> DataFrame:
    """Compute the travel time from the first stop to each stop by departure hour, as a basis for scheduling.

    ``p50_ms`` and ``p85_ms`` are the median and 85th percentile. Only trips observed departing from the first stop
    of their stop list are included, up to the last stop they reached.
    """
    offsets = (
        drives.where("from_start")
        .selectExpr(*STOP_LIST_KEY, "start_ms", "inline(calls)")
        .withColumns(
            {
                "hour": utc_hour("start_ms"),
                "offset_ms": col("arrive_ms") - col("start_ms"),
            }
        )
    )
    return percentiles(
        offsets,
        [*_STOP_KEY, "hour"],
        "offset_ms",
        {"p50_ms": 50, "p85_ms": 85},
        "trips",
    )


def find_short_turns(
    matches: DataFrame, min_unserved: int = 2, min_hits: int = 3
) -> DataFrame:
    """Find trips that turned back at least ``min_unserved`` stops before the end of their stop list.

    The next trip must run in the opposite direction, and both trips must be observed at ``min_hits`` or more stops.
    """
    eligible_trips = matches.where(
        col("direction").isin(OUTWARD, BACK) & (array_size("hits") >= min_hits)
    )
    turn_sql = "struct(line_no, direction, array_max(hits) AS farthest, size(stops) AS stop_count)"
    # Emit each trip under both trip_no and trip_no - 1 so that the groupBy pairs consecutive trips.
    trip_pairs_sql = f"""inline(array(
        struct(trip_no, {turn_sql} AS turn, NULL AS next_direction),
        struct(trip_no - 1 AS trip_no, NULL AS turn, direction AS next_direction)))"""
    return (
        eligible_trips.selectExpr("monitor_id", "session_ms", trip_pairs_sql)
        .groupBy(*TRIP_ID_COLUMNS)
        .agg(
            F.max("turn").alias("turn"), F.max("next_direction").alias("next_direction")
        )
        .where("turn.direction != next_direction")
        .selectExpr(
            *TRIP_ID_COLUMNS,
            "turn.line_no",
            "turn.direction",
            "turn.farthest.stop.stop_seq",
            "turn.farthest.stop.stop_name",
            "turn.farthest.t_ms",
            "turn.stop_count - 1 - turn.farthest.stop.place AS unserved_stops",
        )
        .where(col("unserved_stops") >= min_unserved)
    )


def peak_buses(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrently running buses per line and date, and when it was first reached.

    Uses a sweep line to avoid a self-join on trips. Trips are split at midnight, each part emits +1 at its start
    and -1 at its end, and the running sum of these deltas is the number of active buses.
    """
    line_day_key = ["line_no", "day_ms"]
    day_starts = sequence(
        floor_ms("start_ms", DAY_MS), col("end_ms"), lit(DAY_MS).cast("bigint")
    )
    start_ms = greatest("start_ms", "day_ms")
    end_ms = least("end_ms", col("day_ms") + DAY_MS)
    deltas = (
        trips.withColumn("day_ms", explode(day_starts))
        .withColumns({"start_ms": start_ms, "end_ms": end_ms})
        .where("start_ms < end_ms")
        .selectExpr(
            *line_day_key, "stack(2, start_ms, 1, end_ms, -1) AS (t_ms, change)"
        )
        .groupBy(*line_day_key, "t_ms")
        .agg(F.sum("change").alias("change"))
    )
    return (
        OrderedGroups.of(deltas, line_day_key, ["t_ms"])
        .window(under_way=running_sum("change"))
        .rows.groupBy(*line_day_key)
        .agg(
            F.max("under_way").alias("buses"),
            max_by("t_ms", struct("under_way", -col("t_ms"))).alias("t_ms"),
        )
        .select(
            "line_no",
            utc_date("day_ms").alias("service_date"),
            "buses",
            col("t_ms").alias("peak_ms"),
        )
    )


def compute_vehicle_utilisation(sessions: DataFrame, drives: DataFrame) -> DataFrame:
    """Compute the fraction of each bus's working time spent on trips, attributing sessions to their start date.

    Trip time excludes layovers, and overlaps between trips are counted once.
    """
    trip_ms_sql = "greatest(end_ms - greatest(start_ms, busy_until_ms), 0) AS trip_ms"
    durations = union(
        sessions.selectExpr(
            "monitor_id", "session_ms", "end_ms - session_ms AS working_ms"
        ),
        drives.selectExpr("monitor_id", "session_ms", trip_ms_sql),
    )
    return (
        durations.groupBy("monitor_id", utc_date("session_ms").alias("service_date"))
        .agg(
            count("working_ms").alias("sessions"),
            F.sum("working_ms").alias("working_ms"),
            count("trip_ms").alias("trips"),
            coalesce(F.sum("trip_ms"), lit(0)).alias("trip_ms"),
        )
        .withColumn("utilisation", try_divide("trip_ms", "working_ms"))
    )
