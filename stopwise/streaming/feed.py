"""Streaming source for the live GPS feed, with records in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from stopwise.functions.times import DAY_MS, MINUTE_MS, UTC
from stopwise.sources.gps import PING_COLUMNS, clean_pings
from stopwise.sources.schemas import GPS_RECORDS

MAX_LAG_MS = 10 * MINUTE_MS

# Spark's initial watermark is the Unix epoch, which a reset clock also reports. Shift event time well past it.
EVENT_TIME_SHIFT_MS = 720_000 * DAY_MS

# Future-dated pings are rejected too, so clock skew can never advance the watermark prematurely.
IS_TIMELY = f"unix_micros(received_at) - t_ms * 1000 BETWEEN 0 AND {MAX_LAG_MS * 1000}"


def read_feed(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream GPS records from the Parquet files that arrive in ``folder``.

    The jobs accept any streaming DataFrame with this schema. Batches must be in arrival order: no record
    may have been received before a record in an earlier batch.
    """
    return (
        spark.readStream.schema(GPS_RECORDS.schema).options(**options).parquet(folder)
    )


def timely_pings(records: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Return valid pings received at most ``MAX_LAG_MS`` after their event time, without deduplicating."""
    return (
        clean_pings(records, ["received_at"], time_zone)
        .where(IS_TIMELY)
        .select(*PING_COLUMNS)
    )


def deduplicate_finalized_pings(pings: DataFrame) -> DataFrame:
    """Deduplicate a stream of timely pings, emitting each with an ``event_time`` once the watermark passes it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a tracker that keeps resending
    one report can't overload a task. This adds no latency when downstream windows wait for the watermark anyway.
    """
    with_event_time = pings.withColumn(
        "event_time", timestamp_millis(col("t_ms") + EVENT_TIME_SHIFT_MS)
    )
    # Add one second because Spark drops rows whose event time equals the watermark.
    watermarked = with_event_time.withWatermark(
        "event_time", f"{MAX_LAG_MS // 1000 + 1} seconds"
    )
    return watermarked.groupBy(*PING_COLUMNS, "event_time").count().drop("count")
