"""Compare actual service with the timetable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from stopwise.functions.times import HOUR_MS, MINUTE_MS, utc_date
from stopwise.operators.driving import DRIVE_KEY, explode_stop_calls
from stopwise.operators.joins import LookupTable, lookup_join, union
from stopwise.operators.network import STOP_LIST_KEY
from stopwise.operators.ordered import OrderedGroups, after, before

_STOP_KEY = [*STOP_LIST_KEY, "stop_seq"]
_PLANNED_TRIP_KEY = [*STOP_LIST_KEY, "trip_id"]
_STOP_LIST_DAY_KEY = [*STOP_LIST_KEY, "service_date"]


def get_planned_calls(timetable: DataFrame) -> LookupTable:
    """Return ``planned_ms`` per trip and stop sequence, dropping rows with nulls and using the highest ``plan_id``."""
    entry = "struct(line_no, direction, unix_millis(planned_at) AS planned_ms)"
    latest = (
        timetable.dropna()
        .groupBy("trip_id", "stop_seq")
        .agg(expr(f"max_by({entry}, plan_id) AS entry"))
    )
    return LookupTable.of(latest.select("trip_id", "stop_seq", "entry.*"))


def compute_schedule_adherence(
    drives: DataFrame,
    planned_calls: LookupTable,
    tolerance_ms: int = 30 * MINUTE_MS,
    early_threshold_ms: int = MINUTE_MS,
    late_threshold_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Match each drive to a planned trip and summarize the delays of its observed departures.

    The timetable has no vehicle IDs, so each drive is matched to the nearest planned trip in time at the first of
    its stops that has one within ``tolerance_ms``. Unmatched drives have a null ``trip_id`` and null delays.
    """
    observed_calls = explode_stop_calls(drives).where("observed")
    nearest_trips = _match_nearest_trips(
        observed_calls, planned_calls.rows, tolerance_ms
    )
    matched_trips = nearest_trips.groupBy(*DRIVE_KEY).agg(
        expr("min_by(trip_id, stop_seq) AS trip_id")
    )
    matched_stop_seq = "IF(delay_ms IS NULL, NULL, stop_seq)"
    return (
        lookup_join(
            observed_calls.join(matched_trips, DRIVE_KEY, "left"),
            planned_calls,
            [*_PLANNED_TRIP_KEY, "stop_seq"],
            "left",
        )
        .withColumn("delay_ms", col("depart_ms") - col("planned_ms"))
        .groupBy(*DRIVE_KEY, "trip_id")
        .agg(
            count("delay_ms").alias("calls"),
            count_if(col("delay_ms") < -early_threshold_ms).alias("early_calls"),
            count_if(col("delay_ms") > late_threshold_ms).alias("late_calls"),
            expr(f"min_by(delay_ms, {matched_stop_seq}) AS first_delay_ms"),
            expr(f"max_by(delay_ms, {matched_stop_seq}) AS last_delay_ms"),
        )
    )


def _match_nearest_trips(
    calls: DataFrame, planned_calls: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Match calls to the nearest planned trip within the tolerance. Ties go to the earlier time, then the lowest ID.

    Calls and planned times are sorted together per stop, so each call is compared with only two planned times.
    """
    times = planned_calls.groupBy(*_STOP_KEY, col("planned_ms").alias("t_ms")).agg(
        F.min("trip_id").alias("trip_id")
    )
    timeline = union(
        times, calls.selectExpr(*DRIVE_KEY, "stop_seq", "depart_ms AS t_ms")
    )
    planned_entry = "IF(is_call, NULL, struct(t_ms, trip_id))"
    return (
        OrderedGroups.of(
            timeline.withColumn("is_call", col("trip_id").isNull()),
            _STOP_KEY,
            ["t_ms", "is_call"],
        )
        .window(earlier=before(planned_entry), later=after(planned_entry))
        .rows.where("is_call")
        .selectExpr(
            "*",
            "IF(later.t_ms - t_ms < t_ms - earlier.t_ms, later, coalesce(earlier, later)) AS nearest",
        )
        .where(f"abs(t_ms - nearest.t_ms) <= {tolerance_ms}")
        .select(*DRIVE_KEY, "stop_seq", "nearest.trip_id")
    )


def compute_service_delivery(
    drives: DataFrame, planned_calls: LookupTable, max_gap_ms: int = HOUR_MS
) -> DataFrame:
    """Compare planned and actual trip counts and expected passenger waits per stop list and date.

    Waits assume that passengers arrive at random. All stops of a trip are assigned to the date of its earliest time.
    Gaps longer than ``max_gap_ms`` are treated as service breaks and excluded from the waits.
    """
    planned_trips = LookupTable.of(
        planned_calls.rows.groupBy(*_PLANNED_TRIP_KEY).agg(
            utc_date("min(planned_ms)").alias("service_date")
        )
    )
    drives = drives.withColumn("service_date", utc_date("start_ms"))
    departures = union(
        lookup_join(planned_calls.rows, planned_trips, _PLANNED_TRIP_KEY).selectExpr(
            *_STOP_LIST_DAY_KEY, "true AS is_planned", "stop_seq", "planned_ms AS t_ms"
        ),
        drives.selectExpr(*_STOP_LIST_DAY_KEY, "inline(calls)").selectExpr(
            *_STOP_LIST_DAY_KEY, "false AS is_planned", "stop_seq", "depart_ms AS t_ms"
        ),
    )
    gaps = (
        OrderedGroups.of(
            departures, [*_STOP_LIST_DAY_KEY, "is_planned", "stop_seq"], ["t_ms"]
        )
        .window(previous_ms=before("t_ms"))
        .rows.where(f"t_ms - previous_ms <= {max_gap_ms}")
        .selectExpr(
            *_STOP_LIST_DAY_KEY,
            "is_planned",
            "CAST(t_ms - previous_ms AS decimal(13, 0)) AS gap_ms",
        )
    )
    trips = union(
        planned_trips.rows.selectExpr(*_STOP_LIST_DAY_KEY, "true AS is_planned"),
        drives.selectExpr(*_STOP_LIST_DAY_KEY, "false AS is_planned"),
    )

    def expected_wait_sql(condition: str) -> str:
        sum_squares, sum_gaps = (
            f"double(sum(IF({condition}, {value}, NULL)))"
            for value in ("gap_ms * gap_ms", "gap_ms")
        )
        return f"try_divide({sum_squares}, 2 * {sum_gaps})"

    return (
        union(gaps, trips)
        .groupBy(*_STOP_LIST_DAY_KEY)
        .agg(
            expr("count_if(gap_ms IS NULL AND is_planned) AS planned_trips"),
            expr("count_if(gap_ms IS NULL AND NOT is_planned) AS driven_trips"),
            expr(f"{expected_wait_sql('is_planned')} AS planned_wait_ms"),
            expr(f"{expected_wait_sql('NOT is_planned')} AS actual_wait_ms"),
        )
        .withColumn("excess_wait_ms", col("actual_wait_ms") - col("planned_wait_ms"))
    )
