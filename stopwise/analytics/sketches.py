"""Approximate aggregations using Spark's built-in, bounded-size sketches.

Daily sketches can be stored and later merged over any date range without rereading the raw data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stopwise.functions.grid import cell_id
from stopwise.functions.times import HOUR_MS, floor_ms, utc_date
from stopwise.operators.matching import LINK_KEY
from stopwise.sources.gps import filter_on_grid
from stopwise.sources.schemas import Table

LINK_TIME_SKETCHES = Table(
    "link_time_sketches",
    """line_no string, from_stop string, to_stop string, service_date date, runs bigint, min_ms bigint,
    max_ms bigint, sketch binary""",
)
CELL_TRACKER_SKETCHES = Table(
    "cell_tracker_sketches",
    "cell string, service_date date, pings bigint, sketch binary",
)

# Approximate errors: 0.4% in rank for KLL, 0.8% in cardinality for HLL and 0.1% in rank for the lag percentiles.
_KLL_K = 800
_HLL_LOG_BUCKETS = 14
_LAG_ACCURACY = 1000

# Keeps the frequent-items sketch's error below 0.05% of the total row count.
_MAX_TRACKED_IDS = 8000


def build_link_time_sketches(runs: DataFrame) -> DataFrame:
    """Build a KLL sketch of run durations per link and date."""
    return runs.groupBy(*LINK_KEY, utc_date("to_ms").alias("service_date")).agg(
        count("*").alias("runs"),
        F.min("duration_ms").alias("min_ms"),
        F.max("duration_ms").alias("max_ms"),
        expr(f"kll_sketch_agg_bigint(duration_ms, {_KLL_K}) AS sketch"),
    )


def estimate_link_time_quantiles(sketches: DataFrame) -> DataFrame:
    """Merge the sketches and estimate run duration quantiles per link."""
    return (
        sketches.groupBy(*LINK_KEY)
        .agg(
            F.sum("runs").alias("runs"),
            F.min("min_ms").alias("min_ms"),
            F.max("max_ms").alias("max_ms"),
            expr(f"kll_merge_agg_bigint(sketch, {_KLL_K}) AS sketch"),
        )
        .selectExpr(
            "*",
            *(
                f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}_ms"
                for p in (50, 90, 99)
            ),
        )
        .drop("sketch")
    )


def build_cell_tracker_sketches(pings: DataFrame, cell_size_m: float) -> DataFrame:
    """Build a HyperLogLog sketch of tracker IDs per cell and date."""
    return (
        filter_on_grid(pings)
        .groupBy(
            cell_id("lon", "lat", cell_size_m).alias("cell"),
            utc_date("t_ms").alias("service_date"),
        )
        .agg(
            count("*").alias("pings"),
            expr(f"hll_sketch_agg(monitor_id, {_HLL_LOG_BUCKETS}) AS sketch"),
        )
    )


def estimate_trackers_per_cell(sketches: DataFrame) -> DataFrame:
    """Merge the sketches and estimate the distinct tracker count per cell."""
    return sketches.groupBy("cell").agg(
        F.sum("pings").alias("pings"),
        count("*").alias("dates"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS trackers"),
    )


def estimate_report_lag(pings: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag between event time and receipt, per hour of ``received_at``."""
    quantiles = f"percentile_approx(unix_millis(received_at) - t_ms, array(0.5D, 0.95D, 0.99D), {_LAG_ACCURACY})"
    return (
        pings.groupBy(floor_ms("unix_millis(received_at)", HOUR_MS).alias("hour_ms"))
        .agg(count("*").alias("pings"), expr(f"{quantiles} AS lags"))
        .selectExpr(
            "hour_ms",
            "pings",
            "lags[0] AS p50_ms",
            "lags[1] AS p95_ms",
            "lags[2] AS p99_ms",
        )
    )


def find_heavy_hitter_trackers(records: DataFrame) -> DataFrame:
    """Find trackers that account for about 1% or more of all records, without shuffling by ID."""
    # The threshold is halfway between 1% (must be reported) and 0.5% (must not be); at most 133 IDs can reach it.
    min_share, top_k = 0.0075, 200
    return (
        records.where("monitor_id != ''")
        .selectExpr(
            f"approx_top_k(monitor_id, {top_k}, {_MAX_TRACKED_IDS}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(top) AS (monitor_id, estimated_rows)", "total_rows")
        .where(f"estimated_rows >= {min_share}D * total_rows")
    )
