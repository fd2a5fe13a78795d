"""Daily service delivery report: planned versus driven trips, and the resulting excess wait time for riders."""

from pyspark.sql import DataFrame

from stopwise.analytics import schedule
from stopwise.plans.archive import Archive
from stopwise.plans.trips import TripPlan
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.gps import PING_COLUMNS, filter_accepted, decode_lines
from stopwise.sources.schemas import GPS_LINES, TIMETABLE, Table

DELIVERY = Table(
    "service_delivery",
    """line_no string, direction int, service_date date, planned_trips bigint, driven_trips bigint,
    planned_wait_ms double, actual_wait_ms double, excess_wait_ms double""",
)
INCOMPLETE_TIMETABLE_ROWS = Table("incomplete_timetable_rows", TIMETABLE.schema)


def report_delivery(archive: Archive, store: ParquetStore) -> DataFrame:
    """Overwrite and return the report, partitioned by service date. Timetable rows with nulls are quarantined.

    Archived pings and pings decoded from raw GPS lines are unioned before matching, so a trip can span both sources.
    """
    timetable = archive.table(TIMETABLE)
    store.replace(
        INCOMPLETE_TIMETABLE_ROWS,
        timetable.where(" OR ".join(f"{name} IS NULL" for name in TIMETABLE.columns)),
    )
    decoded_pings = filter_accepted(
        decode_lines(archive.table(GPS_LINES), archive.rules.time_zone)
    )
    plan = TripPlan(
        archive.pings.unionByName(decoded_pings.select(*PING_COLUMNS)),
        archive.network,
        archive.rules,
    )
    store.replace(
        DELIVERY,
        schedule.compute_service_delivery(
            plan.drives, schedule.get_planned_calls(timetable)
        ),
        ["service_date"],
    )
    return store.read(DELIVERY)
