"""Corrections for recoverable timestamp and position faults in tracker reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, unix_millis, when

from stopwise.functions.grid import is_on_grid
from stopwise.functions.times import DAY_MS

# The GPS week number has ten bits, so a receiver's clock can be off by a multiple of this rollover period.
GPS_ERA_MS = 1024 * 7 * DAY_MS


def repair_clocks(pings: DataFrame, max_lag_ms: int = 7 * DAY_MS) -> DataFrame:
    """Correct GPS week rollovers where that brings ``t_ms`` close to ``received_at``, and add ``eras_off``."""
    clock_offset_ms = col("t_ms") - unix_millis("received_at")
    rollovers = F.round(clock_offset_ms / GPS_ERA_MS).cast("int")
    eras_off = when(
        F.abs(clock_offset_ms - rollovers * GPS_ERA_MS) <= max_lag_ms, rollovers
    ).otherwise(0)
    return pings.withColumn("eras_off", eras_off).withColumn(
        "t_ms", col("t_ms") - col("eras_off") * GPS_ERA_MS
    )


def repair_positions(pings: DataFrame) -> DataFrame:
    """Correct off-grid positions caused by negated or swapped coordinates, and add ``position_fault``."""

    def build_position(lon: str, lat: str, fault: str | None) -> Column:
        return struct(
            expr(lon).alias("lon"),
            expr(lat).alias("lat"),
            lit(fault).alias("position_fault"),
        )

    original = build_position("lon", "lat", None)
    repaired = (
        when(is_on_grid("lon", "lat"), original)
        .when(
            is_on_grid("abs(lon)", "abs(lat)"),
            build_position("abs(lon)", "abs(lat)", "negated"),
        )
        .when(is_on_grid("lat", "lon"), build_position("lat", "lon", "swapped"))
        .otherwise(original)
    )
    return pings.withColumns(
        {name: repaired[name] for name in ("lon", "lat", "position_fault")}
    )
