"""Restate link delays by service date to account for late-arriving pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stopwise.functions.times import utc_date
from stopwise.jobs.ingest import decode_day
from stopwise.operators.delays import link_delays
from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize
from stopwise.plans.network import Network
from stopwise.plans.trips import TripPlan
from stopwise.rules import DEFAULT_RULES, Rules
from stopwise.sinks.parquet import ParquetStore, collect_service_dates
from stopwise.sources.folders import file_day
from stopwise.sources.schemas import Table

DATED_PINGS = Table(
    "dated_pings",
    "file_day string, service_date date, monitor_id string, lon double, lat double, t_ms bigint",
)
DATED_DELAYS = Table(
    "dated_link_delays",
    """service_date date, line_no string, from_stop string, to_stop string, hour int, std_ms bigint,
    avg_ms bigint, runs bigint, rate double, last_file_day string""",
)


def restate(
    folder: str, network: Network, store: ParquetStore, rules: Rules = DEFAULT_RULES
) -> None:
    """Recompute the dates affected by a folder from all pings received so far, and write its pings by date.

    Affected dates are recomputed in a single plan, with sessions split at midnight. Other date partitions are
    neither read nor written. A redelivered folder overwrites its own pings, so the dates in its previous
    delivery are also affected. Pings are written last so that a retry after a failure covers the same dates.
    Tracker timestamps are parsed in ``rules.time_zone``, but output dates and hours are always UTC.
    """
    day = file_day(folder)
    pings = decode_day(folder, store, rules.time_zone)
    pings = pings.withColumns({"file_day": lit(day), "service_date": utc_date("t_ms")})
    affected_dates = collect_service_dates(pings) | set(
        store.partitions(DATED_PINGS, "service_date", parent=f"file_day={day}")
    )
    is_affected = col("service_date").cast("string").isin(list(affected_dates))
    affected_pings = (
        store.read(DATED_PINGS)
        .where(is_affected & (col("file_day") != day))
        .unionByName(pings)
    )

    delays = materialize(_compute_delays_by_date(affected_pings, network, rules))
    store.replace_dates(DATED_DELAYS, delays)
    for stale_date in (affected_dates - collect_service_dates(delays)).intersection(
        store.partitions(DATED_DELAYS, "service_date")
    ):
        store.replace_partition(
            DATED_DELAYS, "service_date", stale_date, store.empty(DATED_DELAYS)
        )
    store.replace_partition(
        DATED_PINGS, "file_day", day, pings, partition_by=["service_date"]
    )


def _compute_delays_by_date(
    pings: DataFrame, network: Network, rules: Rules
) -> DataFrame:
    runs = TripPlan(pings, network, rules, within_date=True).runs.withColumn(
        "service_date", utc_date("session_ms")
    )
    last_file_days = pings.groupBy("service_date").agg(
        F.max("file_day").alias("last_file_day")
    )
    return lookup_join(
        link_delays(runs, rules.delay_factor, ["service_date"]),
        last_file_days,
        ["service_date"],
    )
