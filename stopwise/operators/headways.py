"""Compute headways: the time between consecutive buses at a stop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopwise.functions.times import utc_date
from stopwise.operators.ordered import OrderedGroups, after, row_number, total

APPROACH_KEY = ["line_no", "prev_stop", "stop_name"]


def stop_headways(
    events_df: DataFrame, min_events: int, trip_counts_df: DataFrame | None = None
) -> DataFrame:
    """Compute the time between consecutive events for each line, previous stop and stop.

    The previous stop distinguishes the two directions. Stops with fewer than ``min_events`` events and
    lines without a number are excluded. If ``trip_counts_df`` (the trip ``count`` per ``line_no``) is given,
    only the busiest lines' events are materialized.
    """
    events_df = events_df.where("line_no != ''").select(*APPROACH_KEY, "t_ms")
    event_groups = OrderedGroups.of(
        events_df, APPROACH_KEY, ["t_ms"], sizes=trip_counts_df
    )
    headways_df = event_groups.window(
        wait_no=row_number(), next_ms=after("t_ms"), events=total("1")
    ).rows
    return headways_df.where(f"wait_no < events AND events >= {min_events}").selectExpr(
        *APPROACH_KEY, "wait_no", "t_ms AS arrival_ms", "next_ms - t_ms AS wait_ms"
    )


def filter_same_service_date(headways_df: DataFrame) -> DataFrame:
    """Keep headways that start and end on the same ``service_date``, which excludes overnight gaps."""
    dated_df = headways_df.withColumn("service_date", utc_date("arrival_ms"))
    return dated_df.where(col("service_date") == utc_date("arrival_ms + wait_ms"))
