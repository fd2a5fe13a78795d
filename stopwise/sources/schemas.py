"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name and its schema as a DDL string."""

    name: str
    schema: str

    @property
    def fields(self) -> list[tuple[str, str]]:
        """Each column's name and data type. Nested types must be written without spaces."""
        return [tuple(field.split()) for field in re.split(r",\s+", self.schema)]

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return [name for name, _ in self.fields]

    def without(self, column: str) -> Table:
        """Return a copy of the table definition without the given column."""
        return Table(
            self.name,
            ", ".join(
                f"{name} {dtype}" for name, dtype in self.fields if name != column
            ),
        )


GPS_RECORDS = Table(
    "gps_records",
    """record_id bigint, received_at timestamp, monitor_id string, data_sequence string, gps_cmd string,
    gps_hhmmss string, validate_flag string, lat string, lon string, speed string, heading string,
    gps_ddmmyy string, altitude string, vehicle_status string, oil_scale string, temperature string,
    humidity string, course string, location_text string, send_date string, send_time_stamp string""",
)
GPS_LINES = Table("gps_lines", "entry_id bigint, file_day string, body string")
BUS_STOPS = Table(
    "bus_stops",
    """stop_id bigint, line_no string, stop_code string, stop_name string, lat double, lng double,
    direction int, stop_seq int""",
)
BUS_FLEET = Table(
    "bus_fleet",
    "bus_id bigint, plate_no string, operator_name string, line_no string, monitor_id string",
)
ASSIGNMENT_CHANGES = Table(
    "assignment_changes",
    "change_id bigint, monitor_id string, line_no string, effective_at timestamp, recorded_at timestamp",
)
TIMETABLE = Table(
    "timetable",
    "plan_id bigint, trip_id bigint, line_no string, direction int, stop_seq int, planned_at timestamp",
)

# JSON field names of a GPS report, in the column order of gps_records. All values are strings.
JSON_MEMBERS = (
    "id",
    "gpsDate",
    "gpsMonitorId",
    "gpsDataSequence",
    "gpsCmd",
    "gpsHHMMSS",
    "validateFlag",
    "lat",
    "lon",
    "speed",
    "direction",
    "gpsDDMMYY",
    "altitude",
    "vehicleStatus",
    "oilScale",
    "temp",
    "humidity",
    "course",
    "location",
    "gpsSendDate",
    "sendTimeStamp",
)
