"""Jobs that validate and store incoming reports. Each batch is decoded once and overwrites only its own files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.streaming import DataStreamWriter

from stopwise.functions.times import utc_date, wall_clock_ms
from stopwise.jobs.ingest import QUARANTINE, decoded_once
from stopwise.jobs.restate import DATED_PINGS
from stopwise.operators.lineage import materialize, materialize_with_metrics
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.gps import filter_accepted, decode_records, filter_rejected
from stopwise.sources.schemas import Table
from stopwise.streaming.base import DoubleBufferedTable, StreamingJob
from stopwise.streaming.feed import IS_TIMELY, MAX_LAG_MS

LIVE_PINGS = Table(
    "live_pings", "monitor_id string, t_ms bigint, lon double, lat double"
)
RECENT_PINGS = Table("recent_pings", LIVE_PINGS.schema)
UNTIMELY_PINGS = Table(
    "untimely_pings", f"record_id bigint, received_at timestamp, {LIVE_PINGS.schema}"
)
INVALID_RECORDS = Table(
    "invalid_records",
    """record_id bigint, received_at timestamp, report struct<monitor_id:string,lon:string,lat:string,send_date:string>,
    reason string""",
)


class PingIntake(StreamingJob):
    """Splits the feed into deduplicated timely pings, untimely pings and invalid records.

    Pings are written on arrival. Duplicates within a batch are combined before the shuffle, so a tracker that keeps
    resending one report can't cause data skew. Later duplicates can be timely only within the allowed lag, so the
    deduplication state only needs to retain pings from that window.
    """

    def __init__(self, store: ParquetStore, rules: Rules = DEFAULT_RULES):
        super().__init__(store, rules)
        self._recent = DoubleBufferedTable(store, RECENT_PINGS)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        raw_records = stream.selectExpr(
            "*", "struct(monitor_id, lon, lat, send_date) AS report"
        )
        decoded = decode_records(
            raw_records, ["record_id", "received_at", "report"], self.rules.time_zone
        )
        return {"intake": decoded.writeStream.foreachBatch(self._take_in)}

    def result(self) -> DataFrame:
        """Return the deduplicated timely pings."""
        return self.store.read(LIVE_PINGS)

    def _take_in(self, decoded: DataFrame, batch_id: int) -> None:
        decoded = materialize(
            decoded.withColumn("report", expr("IF(reason IS NULL, NULL, report)"))
        )
        self.append(INVALID_RECORDS, batch_id, filter_rejected(decoded))
        self.append(
            UNTIMELY_PINGS,
            batch_id,
            filter_accepted(decoded).where(f"NOT ({IS_TIMELY})"),
        )
        incoming = (
            filter_accepted(decoded)
            .where(IS_TIMELY)
            .selectExpr(*LIVE_PINGS.columns, "true AS is_new")
        )
        deduplicated, latest_ms = materialize_with_metrics(
            incoming.union(self._recent.before(batch_id).selectExpr("*", "false"))
            .groupBy(*LIVE_PINGS.columns)
            .agg(F.min("is_new").alias("is_new")),
            "max(t_ms)",
        )
        self.append(LIVE_PINGS, batch_id, deduplicated.where("is_new"))
        self._recent.write(
            batch_id, deduplicated.where(col("t_ms") + MAX_LAG_MS >= latest_ms)
        )


class FolderIngest(StreamingJob):
    """Decodes each new file in the daily folders once and writes its pings partitioned by service date.

    There is no watermark, so late pings are never dropped. The stream must have ``file_day`` and ``body`` columns.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"folders": stream.writeStream.foreachBatch(self._take_in)}

    def result(self) -> DataFrame:
        """Return the ping count, time range and number of source folders per service date and tracker."""
        return (
            self.store.read(DATED_PINGS)
            .groupBy("service_date", "monitor_id")
            .agg(
                count("*").alias("pings"),
                F.min("t_ms").alias("first_ms"),
                F.max("t_ms").alias("last_ms"),
                count_distinct("file_day").alias("folders"),
            )
        )

    def _take_in(self, raw_lines: DataFrame, batch_id: int) -> None:
        decoded = decoded_once(raw_lines, self.rules.time_zone)
        pings = filter_accepted(decoded).withColumn(
            "service_date", utc_date(wall_clock_ms("t_ms", self.rules.time_zone))
        )
        self.append(DATED_PINGS, batch_id, pings, "service_date")
        self.append(QUARANTINE, batch_id, filter_rejected(decoded), "file_day")
