"""Export the service as actually operated in General Transit Feed Specification (GTFS) format.

Journey planners and accessibility tools consume GTFS. Spark writes each table as a folder of CSV files, and
``zip_feed`` then packages them into the single zip file those tools expect.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, posexplode, translate, when

from stopwise.functions.times import DAY_MS, UTC, floor_ms, utc_date
from stopwise.operators.driving import DRIVE_ID_COLUMNS
from stopwise.operators.network import BACK, OUTWARD, STOP_LIST_KEY
from stopwise.plans.trips import TripPlan
from stopwise.sinks.text import read_text, write_text
from stopwise.sources.folders import list_folder, resolve_hadoop_path
from stopwise.sources.schemas import Table

AGENCY = Table(
    "agency", "agency_name string, agency_url string, agency_timezone string"
)
ROUTES = Table("routes", "route_id string, route_short_name string, route_type int")
STOPS = Table(
    "stops", "stop_id string, stop_name string, stop_lat double, stop_lon double"
)
CALENDAR_DATES = Table(
    "calendar_dates", "service_id string, date string, exception_type int"
)
TRIPS = Table(
    "trips",
    "route_id string, service_id string, trip_id string, direction_id int, block_id string",
)
STOP_TIMES = Table(
    "stop_times",
    "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int, timepoint int",
)
TABLES = (AGENCY, ROUTES, STOPS, CALENDAR_DATES, TRIPS, STOP_TIMES)

# GTFS codes: route_type for a bus route, and exception_type for a date on which a service runs.
_BUS, _RUNS_ON_DATE = 3, 1


@dataclass(frozen=True)
class Agency:
    """The transit agency operating the service. The defaults are placeholders that keep the feed valid."""

    name: str = "Bus operator"
    url: str = "https://example.org"


def export_feed(plan: TripPlan, root: str, agency: Agency = Agency()) -> None:
    """Overwrite the feed under ``root`` with the plan's driven trips. Times are UTC.

    A GTFS block is a sequence of trips by one vehicle, so a trip that overlaps an earlier trip in the same session
    gets its own block.
    """
    stops = plan.network.stops
    overlaps = col("start_ms") < col("busy_until_ms")
    trips = plan.drives.withColumns(
        {
            "route_id": _make_id("route", "line_no"),
            "service_id": translate(utc_date("start_ms").cast("string"), "-", ""),
            "trip_id": _make_id("trip", *DRIVE_ID_COLUMNS),
            "direction_id": when(col("direction") == BACK, BACK).otherwise(OUTWARD),
            "block_id": _make_id(
                "block",
                "monitor_id",
                "session_ms",
                when(overlaps, col("drive_no")).otherwise(0),
            ),
        }
    )
    tables = {
        AGENCY: stops.sparkSession.range(1, numPartitions=1).select(
            *map(lit, (*astuple(agency), UTC))
        ),
        ROUTES: plan.network.lines.rows.select(
            _make_id("route", "line_no"), "line_no", lit(_BUS)
        ),
        STOPS: stops.select(
            _make_id("stop", *STOP_LIST_KEY, "stop_seq"), "stop_name", "lat", "lng"
        ),
        CALENDAR_DATES: trips.select("service_id")
        .distinct()
        .select("*", "service_id", lit(_RUNS_ON_DATE)),
        TRIPS: trips.select(*TRIPS.columns),
        STOP_TIMES: _build_stop_times(trips),
    }
    for table, df in tables.items():
        write_text(df.toDF(*table.columns), f"{root}/{table.name}", header=True)


def zip_feed(spark: SparkSession, root: str, path: str) -> None:
    """Stream an exported feed into a new zip file, merging each table's part files under a single header."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    zip_stream = spark._jvm.java.util.zip.ZipOutputStream(
        file_system.create(hadoop_path, False)
    )
    try:
        for table in TABLES:
            zip_stream.putNextEntry(
                spark._jvm.java.util.zip.ZipEntry(f"{table.name}.txt")
            )
            zip_stream.write(bytearray(",".join(table.columns).encode() + b"\n"))
            for file_name in list_folder(spark, f"{root}/{table.name}"):
                if file_name.endswith(".csv"):
                    _copy_records(spark, f"{root}/{table.name}/{file_name}", zip_stream)
    finally:
        zip_stream.close()


def _copy_records(spark: SparkSession, path: str, output_stream: object) -> None:
    """Copy a file to a Java output stream, skipping the header line."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    input_stream = file_system.open(hadoop_path)
    try:
        input_stream.readLine()
        input_stream.transferTo(output_stream)
    finally:
        input_stream.close()


def read_feed_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read one table from an exported feed."""
    return read_text(spark, f"{root}/{table.name}", table, header=True)


def _make_id(prefix: str, *columns: Column | str) -> Column:
    """Build a colon-delimited ID. To avoid collisions, only the first column may contain free text."""
    return concat_ws(":", lit(prefix), *columns)


def _build_stop_times(trips: DataFrame) -> DataFrame:
    """Build the ``stop_times`` table, marking observed times as timepoints.

    Times are relative to the midnight before the trip starts, so they can exceed 24:00.
    """

    def format_time(time_column: str) -> Column:
        seconds = f"({time_column} - midnight_ms) DIV 1000"
        return expr(
            f"format_string('%02d:%02d:%02d', {seconds} DIV 3600, {seconds} DIV 60 % 60, {seconds} % 60)"
        )

    midnight = floor_ms("start_ms", DAY_MS).alias("midnight_ms")
    calls = trips.select("trip_id", *STOP_LIST_KEY, midnight, posexplode("calls"))
    return calls.select("*", "col.*").select(
        "trip_id",
        format_time("arrive_ms"),
        format_time("depart_ms"),
        _make_id("stop", *STOP_LIST_KEY, "stop_seq"),
        col("pos") + 1,
        col("observed").cast("int"),
    )
