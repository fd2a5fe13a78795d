"""Run time, delay and congestion reports for the links between stops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    exp,
    expr,
    greatest,
    lit,
    log,
    sqrt,
)

from stopwise.functions.geodesy import distance_m
from stopwise.functions.times import MINUTE_MS, utc_date, utc_hour
from stopwise.operators.delays import (
    duration_histogram,
    count_late_runs_sql,
    with_standard_time,
)
from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize
from stopwise.operators.matching import LINK_KEY
from stopwise.operators.network import STOP_LIST_KEY, segments
from stopwise.operators.ordered import OrderedGroups, before, running_sum
from stopwise.operators.quantiles import percentiles
from stopwise.operators.trips import TRIP_ID_COLUMNS

_LOST_MS_EXPR = "sum((duration_ms - std_ms) * runs) AS lost_ms"

# Run times are quantized to the reporting interval, so even identical values have about 5% uncertainty.
_MIN_LOG_VARIANCE = 0.05**2


def sweep_delay_factors(
    runs: DataFrame, factors_pct: Sequence[int] = (110, 125, 150, 200, 300)
) -> DataFrame:
    """Compute each line's late-run rate for each delay factor, given as a percentage."""
    late_run_exprs = (
        f"struct({factor_pct} AS factor_pct, sum(IF(100 * duration_ms > {factor_pct} * std_ms, runs, 0)) AS late_runs)"
        for factor_pct in factors_pct
    )
    return (
        with_standard_time(duration_histogram(runs, []))
        .groupBy("line_no")
        .agg(
            F.sum("runs").alias("runs"),
            expr(f"array({', '.join(late_run_exprs)}) AS factors"),
        )
        .selectExpr("line_no", "runs", "inline(factors)")
        .selectExpr(
            "line_no", "factor_pct", "runs", "late_runs", "late_runs / runs AS rate"
        )
    )


def rollup_delays(runs: DataFrame, delay_factor: float) -> DataFrame:
    """Aggregate late runs and lost time by line and hour, by line, by hour and for the whole network."""
    return (
        with_standard_time(duration_histogram(runs, ["hour"]))
        .cube("line_no", "hour")
        .agg(
            expr(
                "array('line_hour', 'line', 'hour', 'network')[int(grouping_id())] AS level"
            ),
            F.sum("runs").alias("runs"),
            expr(f"{count_late_runs_sql(delay_factor)} AS late_runs"),
            expr(_LOST_MS_EXPR),
        )
        .where("runs > 0")
        .selectExpr(
            "level",
            "line_no",
            "hour",
            "runs",
            "late_runs",
            "late_runs / runs AS rate",
            "lost_ms",
        )
    )


def rank_worst_links(runs: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` links per date, ranked by time lost relative to their standard run time."""
    # Spark applies a limit on row_number() within each task before it shuffles by date.
    rank_sql = f"row_number() OVER (PARTITION BY service_date ORDER BY lost_ms DESC, {', '.join(LINK_KEY)}) AS place"
    return (
        with_standard_time(duration_histogram(runs, ["service_date"]))
        .groupBy(*LINK_KEY, "service_date")
        .agg(F.sum("runs").alias("runs"), expr(_LOST_MS_EXPR))
        .selectExpr("service_date", rank_sql, *LINK_KEY, "runs", "lost_ms")
        .where(f"place <= {top_n}")
    )


def compute_run_time_percentiles(runs: DataFrame) -> DataFrame:
    """Compute each link's exact run-time percentiles and its buffer index, ``(p95 - p50) / p50``."""
    percentile_levels = {
        "min_ms": 0,
        "p50_ms": 50,
        "p85_ms": 85,
        "p95_ms": 95,
        "max_ms": 100,
    }
    return percentiles(
        runs, LINK_KEY, "duration_ms", percentile_levels, "runs"
    ).selectExpr("*", "try_divide(p95_ms - p50_ms, p50_ms) AS buffer_index")


def compute_link_speeds(runs: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute the average speed between adjacent stops by hour of day, as total straight-line distance over total time."""
    segment_key = [*STOP_LIST_KEY, "from_seq"]
    length_m = distance_m("lng", "lat", "next.lng", "next.lat")
    lengths = segments(stops).select(
        *STOP_LIST_KEY, col("stop_seq").alias("from_seq"), length_m.alias("length_m")
    )
    totals = runs.groupBy(*segment_key, utc_hour("to_ms").alias("hour")).agg(
        F.count("*").alias("runs"), F.sum("duration_ms").alias("total_ms")
    )
    return totals.join(lengths, segment_key).selectExpr(
        *segment_key,
        "hour",
        "length_m",
        "runs",
        "total_ms",
        "try_divide(3600 * length_m * runs, total_ms) AS kmh",
    )


def detect_incidents(
    runs: DataFrame,
    min_runs: int = 10,
    min_excess_ms: int = 120_000,
    mad_factor: int = 5,
) -> DataFrame:
    """Detect outlier runs far above their link's median run time, using the median absolute deviation (MAD).

    Unlike the mean and standard deviation, the median and MAD are robust to the outliers being detected.
    """
    runs = materialize(
        runs.select(*TRIP_ID_COLUMNS, "run_no", *LINK_KEY, "to_ms", "duration_ms")
    )
    medians = (
        percentiles(runs, LINK_KEY, "duration_ms", {"median_ms": 50})
        .where(f"n >= {min_runs}")
        .drop("n")
    )
    deviations = lookup_join(runs, medians, LINK_KEY).selectExpr(
        "*", "abs(duration_ms - median_ms) AS deviation_ms"
    )
    mad_by_link = percentiles(deviations, LINK_KEY, "deviation_ms", {"spread_ms": 50})
    return (
        lookup_join(
            deviations.where(f"duration_ms - median_ms > {min_excess_ms}"),
            mad_by_link,
            LINK_KEY,
        )
        .where(f"deviation_ms > {mad_factor} * spread_ms")
        .select(*runs.columns, "median_ms", "spread_ms")
    )


def find_congestion_episodes(
    runs: DataFrame,
    slow_factor: float = 1.5,
    max_gap_ms: int = 30 * MINUTE_MS,
    min_buses: int = 2,
) -> DataFrame:
    """Find periods of consecutive slow runs between the same two stops, across all lines.

    A run is slow if it exceeds ``slow_factor`` times the stop pair's median. An episode ends at a normal run or a gap
    longer than ``max_gap_ms``. Requiring ``min_buses`` distinct buses separates congestion from single-vehicle problems.
    """
    edge_key = ["from_stop", "to_stop"]
    runs = materialize(
        runs.select(*edge_key, "monitor_id", "from_ms", "to_ms", "duration_ms")
    )
    medians = percentiles(runs, edge_key, "duration_ms", {"median_ms": 50}).drop("n")
    flagged = lookup_join(runs, medians, edge_key).withColumn(
        "slow", col("duration_ms") > slow_factor * col("median_ms")
    )
    return (
        OrderedGroups.of(flagged, edge_key, ["from_ms", "to_ms", "monitor_id"])
        .window(previous=before("struct(slow, from_ms)"))
        .where("slow")
        .window(
            episode_no=running_sum(
                f"IF(previous.slow AND from_ms - previous.from_ms <= {max_gap_ms}, 0, 1)"
            )
        )
        .rows.groupBy(*edge_key, "episode_no", "median_ms")
        .agg(
            F.min("from_ms").alias("start_ms"),
            F.max("to_ms").alias("end_ms"),
            F.count("*").alias("runs"),
            count_distinct("monitor_id").alias("buses"),
            F.sum(col("duration_ms") - col("median_ms")).alias("lost_ms"),
        )
        .where(col("buses") >= min_buses)
        .drop("episode_no")
    )


def detect_run_time_shifts(
    runs: DataFrame, min_runs: int = 5, min_score: float = 3, min_change: float = 0.2
) -> DataFrame:
    """Compare each link's daily run times with all earlier dates to detect shifts, such as road works starting or ending.

    Run times are skewed, so they are compared on a log scale. ``ratio`` is the ratio of geometric means and ``score``
    is Welch's t-statistic. ``shifted`` is true if the change meets both ``min_score`` and ``min_change``.
    """
    daily_stats = (
        runs.where("duration_ms > 0")
        .withColumn("x", log("duration_ms"))
        .groupBy(*LINK_KEY, utc_date("to_ms").alias("service_date"))
        .agg(
            F.count("*").alias("runs"),
            F.sum("x").alias("sum"),
            F.sum(col("x") ** 2).alias("squares"),
        )
    )
    window = (
        Window.partitionBy(*LINK_KEY)
        .orderBy("service_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_stats = daily_stats.withColumns(
        {
            f"earlier_{name}": F.sum(name).over(window)
            for name in ("runs", "sum", "squares")
        }
    )

    def mean_and_variance(prefix: str) -> tuple[Column, Column]:
        count, total, sum_squares = (
            col(prefix + name) for name in ("runs", "sum", "squares")
        )
        return (
            total / count,
            greatest(
                (sum_squares - total**2 / count) / (count - 1), lit(_MIN_LOG_VARIANCE)
            )
            / count,
        )

    (mean, variance), (earlier_mean, earlier_variance) = mean_and_variance(
        ""
    ), mean_and_variance("earlier_")
    ratio = exp(mean - earlier_mean)
    score = (mean - earlier_mean) / sqrt(variance + earlier_variance)
    is_shifted = (F.abs(score) >= min_score) & (F.abs(ratio - 1) >= min_change)
    return (
        daily_stats.where((col("runs") >= min_runs) & (col("earlier_runs") >= min_runs))
        .withColumns({"ratio": ratio, "score": score, "shifted": is_shifted})
        .select(
            *LINK_KEY,
            "service_date",
            "runs",
            "earlier_runs",
            "ratio",
            "score",
            "shifted",
        )
    )
