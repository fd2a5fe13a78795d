"""Measure delays by comparing run times with the fastest run on the same link.

Runs are pre-aggregated by link, hour and duration before the shuffle. The size of the resulting
histogram per link is bounded by the calendar and the range of durations, not by the number of buses.
The standard time is then computed with a window function over the histogram.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stopwise.functions.times import UTC, utc_date, utc_hour, wall_clock_ms
from stopwise.operators.matching import LINK_KEY


def duration_histogram(
    runs_df: DataFrame, group_cols: Sequence[str], time_zone: str = UTC
) -> DataFrame:
    """Count runs by link, ``group_cols`` and duration, and record the latest wall-clock end time.

    ``group_cols`` may include ``hour`` and ``service_date``, which are derived from the run's end time if missing.
    """
    calendar_funcs = {"hour": utc_hour, "service_date": utc_date}
    end_ms = wall_clock_ms("to_ms", time_zone)
    derived_cols = {
        name: func(end_ms)
        for name, func in calendar_funcs.items()
        if name in group_cols and name not in runs_df.columns
    }
    return (
        runs_df.withColumns(derived_cols)
        .groupBy(*LINK_KEY, *group_cols, "duration_ms")
        .agg(count("*").alias("runs"), F.max(expr(end_ms)).alias("last_ms"))
    )


def with_standard_time(
    histogram_df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``std_ms``, the minimum duration per link and ``partition_cols``."""
    return histogram_df.selectExpr(
        "*",
        f"min(duration_ms) OVER (PARTITION BY {', '.join([*LINK_KEY, *partition_cols])}) AS std_ms",
    )


def count_late_runs_sql(delay_factor: float) -> str:
    """Build SQL that counts runs strictly longer than ``delay_factor`` times the standard time."""
    return f"sum(IF(duration_ms > std_ms * {float(delay_factor)}D, runs, 0))"


def hourly_rates(
    histogram_df: DataFrame, delay_factor: float, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return standard time, run count, mean time, delay rate and last date by link, ``partition_cols`` and hour."""
    return (
        with_standard_time(histogram_df, partition_cols)
        .groupBy(*LINK_KEY, *partition_cols, "hour", "std_ms")
        .agg(
            F.sum("runs").alias("runs"),
            expr("sum(duration_ms * runs) DIV sum(runs) AS avg_ms"),
            expr(f"{count_late_runs_sql(delay_factor)} / sum(runs) AS rate"),
            utc_date("max(last_ms)").alias("last_date"),
        )
    )


def link_delays(
    runs_df: DataFrame,
    delay_factor: float,
    partition_cols: Sequence[str] = (),
    time_zone: str = UTC,
) -> DataFrame:
    """Compute hourly delay rates from runs, using one standard time per link and ``partition_cols``."""
    return hourly_rates(
        duration_histogram(runs_df, [*partition_cols, "hour"], time_zone),
        delay_factor,
        partition_cols,
    )
