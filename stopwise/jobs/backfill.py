"""Backfill the daily job over multiple day folders, using a run log to resume after a failure."""

from pyspark.sql import DataFrame

from stopwise.jobs.daily import MISSRATE, WAITTIME, store_results
from stopwise.jobs.ingest import QUARANTINE, decode_day
from stopwise.operators.joins import union
from stopwise.plans.network import Network
from stopwise.plans.trips import TripPlan
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.sinks import DayStore
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.folders import list_day_folders, file_day
from stopwise.sources.schemas import Table

RUN_LOG = Table(
    "run_log",
    "file_day string, lines_read bigint, pings bigint, rejected bigint, headway_rows bigint, delay_rows bigint",
)


def backfill(
    root: str,
    network: Network,
    store: ParquetStore,
    rules: Rules = DEFAULT_RULES,
    result_store: DayStore | None = None,
) -> DataFrame:
    """Process the day folders under ``root`` that are not yet in the run log, oldest first, and return the log.

    A day is logged only after both of its result tables are written. An interrupted day is therefore
    reprocessed from scratch, overwriting any partial output.

    Args:
        store: Destination for the run log and quarantine, and for the result tables unless ``result_store`` is set.
    """
    result_store = result_store or store
    completed_days = {
        row.file_day for row in store.read(RUN_LOG).select("file_day").collect()
    }
    for folder in list_day_folders(store.spark, root):
        day = file_day(folder)
        if day not in completed_days:
            pings = decode_day(folder, store, rules.time_zone)
            store_results(TripPlan(pings, network, rules), day, result_store)
            store.store_day(
                RUN_LOG, day, _build_log_entry(pings, store, result_store, day)
            )
    return store.read(RUN_LOG)


def _build_log_entry(
    pings: DataFrame, store: ParquetStore, result_store: DayStore, day: str
) -> DataFrame:
    dfs_by_metric = {
        "pings": pings,
        "rejected": store.read_day(QUARANTINE, day),
        "headway_rows": result_store.read_day(WAITTIME, day),
        "delay_rows": result_store.read_day(MISSRATE, day),
    }
    tagged_df = union(
        *(df.selectExpr(f"'{name}' AS kind") for name, df in dfs_by_metric.items())
    )
    return tagged_df.selectExpr(
        *(f"count_if(kind = '{name}') AS {name}" for name in dfs_by_metric)
    ).selectExpr("*", "pings + rejected AS lines_read")
