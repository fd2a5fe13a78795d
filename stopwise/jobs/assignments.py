"""Incrementally update the tracker-to-line table from the dispatchers' daily change batches.

Each batch is merged into the latest table version to produce a new one. A version is committed only once it is
recorded in the merge log, so the job is safe to interrupt at any point. The log also stores each batch's
fingerprint: a merged batch is reprocessed if it has gained new records, and skipped otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stopwise.functions.times import utc_date
from stopwise.operators.assignments import IS_USABLE_CHANGE, merge_changes
from stopwise.operators.network import vehicle_lines
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.schemas import ASSIGNMENT_CHANGES, Table

ASSIGNMENTS = Table(
    "assignments",
    "version int, monitor_id string, line_no string, change_id bigint, effective_at timestamp",
)
MERGE_LOG = Table("merge_log", "version int, batch_date string, fingerprint bigint")
IGNORED_CHANGES = Table(
    "ignored_changes", f"batch_date string, {ASSIGNMENT_CHANGES.schema}"
)


def apply_changes(
    bus_fleet: DataFrame, changes: DataFrame, store: ParquetStore
) -> None:
    """Merge pending changes, batched by the UTC date of ``recorded_at``. The fleet register seeds version 0."""
    version = _get_latest_version(store)
    if version is None:
        version = 0
        null_cols = {
            "change_id": lit(None).cast("bigint"),
            "effective_at": lit(None).cast("timestamp"),
        }
        _commit(store, version, vehicle_lines(bus_fleet).withColumns(null_cols))
    dated_changes = changes.withColumn(
        "batch_date", utc_date("unix_millis(recorded_at)").cast("string")
    )
    batches = dated_changes.groupBy("batch_date").agg(
        expr("bit_xor(DISTINCT xxhash64(change_id)) AS fingerprint")
    )
    for batch_date, fingerprint in sorted(
        batches.join(store.read(MERGE_LOG), batches.columns, "left_anti").collect()
    ):
        batch = dated_changes.where(col("batch_date") == batch_date)
        store.replace_partition(
            IGNORED_CHANGES,
            "batch_date",
            batch_date,
            batch.where(f"NOT ({IS_USABLE_CHANGE})"),
        )
        merged = merge_changes(
            _read_version(store, version), batch.where(IS_USABLE_CHANGE)
        )
        version += 1
        _commit(store, version, merged, batch_date, fingerprint)


def read_current_assignments(store: ParquetStore) -> DataFrame:
    """Return each active tracker with its line and the ID of the change that assigned it, if any."""
    version = _get_latest_version(store)
    snapshot = (
        store.empty(ASSIGNMENTS) if version is None else _read_version(store, version)
    )
    return snapshot.where("line_no IS NOT NULL").select(
        "monitor_id", "line_no", "change_id"
    )


def _get_latest_version(store: ParquetStore) -> int | None:
    return store.read(MERGE_LOG).agg(F.max("version")).first()[0]


def _read_version(store: ParquetStore, version: int) -> DataFrame:
    return store.read_partitions(ASSIGNMENTS, "version", [version]).drop("version")


def _commit(
    store: ParquetStore,
    version: int,
    df: DataFrame,
    batch_date: str | None = None,
    fingerprint: int | None = None,
) -> None:
    store.replace_partition(ASSIGNMENTS, "version", version, df)
    log_entry = {
        "batch_date": lit(batch_date).cast("string"),
        "fingerprint": lit(fingerprint).cast("bigint"),
    }
    store.replace_partition(
        MERGE_LOG,
        "version",
        version,
        store.spark.range(1, numPartitions=1).withColumns(log_entry),
    )
