"""Generate a small town's test archive, covering edge cases. All names, IDs and malformed values are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from stopwise import Network
from stopwise.sources import schemas
from tests.bruteforce.basics import cell_of, centre_of

START = datetime(2024, 2, 29, 21, 0, tzinfo=UTC)
SHARED_ID = "000"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_MAIN_STREET_STOPS = [
    "Alder",
    'Birch "Old", Mill',
    "Cedar ",
    "东站",
    "Elm [Bay 2]",
    "Fir\\",
    "Oak" * 90,
]


def to_arrow(table, rows):
    schema = pa.schema(
        [
            (name, _ARROW_TYPES.get(dtype, pa.timestamp("us", "UTC")))
            for name, dtype in table.fields
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def grid_position(east, north=0):
    """Return the cell centre for a point on a grid with roughly 330 m spacing. The grid crosses a mesh boundary."""
    return centre_of(cell_of(121.49 + 0.0035 * east, 31.24 + 0.003 * north))


def format_report_time(ts):
    return f"{ts:%b} {ts.day}, {ts.year} {ts.hour % 12 or 12}:{ts:%M:%S %p}"


def _build_stop_lists():
    """Return a mapping of (line, direction) to a list of (stop_seq, name, position) tuples."""

    def add_stop_seq(stops, stop_seqs=None):
        return [
            (seq, *stop)
            for seq, stop in zip(
                stop_seqs or range(1, len(stops) + 1), stops, strict=True
            )
        ]

    main = [(name, grid_position(east)) for east, name in enumerate(_MAIN_STREET_STOPS)]
    branch = [
        *main[1:4],
        ("Pine", grid_position(4, 1)),
        ("pine", grid_position(5, 2)),
        ("Yew", grid_position(6, 3)),
    ]
    north = [(f"North {n}", grid_position(n, 8)) for n in range(6)]
    edge_case_stops = [
        ("Ash", grid_position(0, -4)),
        ("Twin", grid_position(1, -4)),
        ("Twin", grid_position(2, -4)),
        ("Hid", grid_position(3, -4)),
    ]
    edge_case_stops += [
        ("Hider", grid_position(3, -4)),
        ("Gap", grid_position(4, -4)),
        ("End", grid_position(5, -4)),
    ]
    spur = [(f"Spur {n}", grid_position(n, 12)) for n in range(5)]
    return {
        ("1", 0): add_stop_seq(main),
        ("1", 1): add_stop_seq(main[::-1]),
        ("10", 0): add_stop_seq(branch),
        ("10", 1): add_stop_seq(branch[::-1]),
        ("", 0): add_stop_seq(main[2:]),
        ("loop", 2): add_stop_seq([*north, ("Yew", grid_position(6, 8))]),
        ("flawed", 0): add_stop_seq(edge_case_stops, [0, 1, 2, 3, 4, 7, 8]),
        ("flawed", 2): add_stop_seq(edge_case_stops[::-1]),
        ("stub", 0): add_stop_seq([("Lone", grid_position(5, 12))]),
        ("stub", 1): add_stop_seq(spur[::-1]),
        ("swapped", 0): add_stop_seq(
            [
                ("Far", grid_position(-1, 16)),
                *[(f"S{n}", grid_position(n, 16)) for n in (4, 3, 2, 1, 0)],
                ("Top", grid_position(5, 16)),
            ]
        ),
        ("swapped", 1): add_stop_seq(
            [(f"S{n}", grid_position(n, 16)) for n in range(5)]
        ),
        ("ring", 2): add_stop_seq(
            [
                (f"Ring {n}", grid_position(n % 3, 24 + n // 3))
                for n in (0, 1, 2, 5, 4, 3, 0)
            ]
        ),
        ("back only", 1): add_stop_seq(north[:3]),
        ("single", 7): add_stop_seq([("Island", grid_position(20, 20))]),
    }


def _build_stops():
    rows = [
        dict(
            line_no="1",
            direction=0,
            stop_seq=3,
            stop_name="Replaced",
            lng=121.0,
            lat=31.0,
        )
    ]
    for (line, direction), stops in _build_stop_lists().items():
        rows += [
            dict(
                line_no=line,
                direction=direction,
                stop_seq=seq,
                stop_name=name,
                lng=lon,
                lat=lat,
            )
            for seq, name, (lon, lat) in stops
        ]
    rows += [
        {**rows[5], column: None}
        for column in ("line_no", "direction", "stop_seq", "stop_name", "lng")
    ]
    rows += [
        {**rows[5], "lng": 0.0, "lat": 0.0},
        {**rows[5], "line_no": "broken", "lat": float("nan")},
    ]
    return [{**row, "stop_id": stop_id} for stop_id, row in enumerate(rows)]


def _simulate_drive(rng, route, start_time, laps):
    """Yield (time, position, speed) pings for round trips on a route, with missed stops, GPS outliers and dwells."""
    event_time = start_time
    round_trip = route + route[-2:0:-1]
    for current_stop, next_stop in pairwise(round_trip * laps + route[:2]):
        num_dwell_pings = rng.choices([0, 1, 2, 4], [2, 10, 3, 1])[0]
        midpoint = (current_stop[0] + next_stop[0]) / 2, (
            current_stop[1] + next_stop[1]
        ) / 2 + 0.0006
        outliers = (
            [(rng.choice([rng.choice(route), (0, 0), (121.6, 31.4)]), 40)]
            if rng.random() < 0.05
            else []
        )
        for (lon, lat), speed in (
            [(current_stop, 0)] * num_dwell_pings
            + outliers
            + [(midpoint, rng.choice([20, 35]))]
        ):
            event_time += timedelta(
                seconds=rng.choices([0, 30, 60, 400, 1500], [2, 60, 60, 2, 1])[0]
            )
            yield event_time, (
                lon + rng.uniform(-2e-4, 2e-4),
                lat + rng.uniform(-2e-4, 2e-4),
            ), speed


def _build_bus_specs():
    """Return (tracker, registered line, route, start offset in minutes, laps) for each simulated bus."""
    routes = {
        key: [position for _, _, position in stops]
        for key, stops in _build_stop_lists().items()
    }
    main_route = routes["1", 0]
    return [
        *((f"1-{n}", "1", main_route, 4 * n, 10) for n in range(4)),
        ("1-0", "1", main_route, 24 * 60, 2),
        *((f"10-{n}", "10", routes["10", 0], 9 * n, 8) for n in range(2)),
        *((SHARED_ID, "1", main_route, 7 * n, 7) for n in range(3)),
        ("1-0 ", "10", main_route, 20, 3),
        ("blank", "", main_route[2:], 0, 4),
        ("loop", "loop", routes["loop", 2], 0, 4),
        ("flawed", "flawed", routes["flawed", 0], 0, 6),
        ("stub", "stub", [grid_position(n, 12) for n in range(6)], 0, 4),
        ("swapped", "swapped", [grid_position(n, 16) for n in range(6)], 0, 4),
        ("back", "back only", routes["back only", 1], 0, 2),
        ("nowhere", "no stops", main_route, 0, 1),
        ("unknown", None, routes["10", 0], 0, 2),
        ("ring", "ring", routes["ring", 2][:-1] * 3, 0, 1),
    ]


def _generate_gps_records(rng):
    pings = [
        (tracker, *ping)
        for tracker, _, route, minutes, laps in _build_bus_specs()
        for ping in _simulate_drive(
            rng, route, START + timedelta(minutes=minutes), laps
        )
    ]
    depot_positions = [(121.4995 + 0.001 * east, 31.2305) for east in (0, 1, 2, 9)]
    pings += [
        ("10-0", START - timedelta(minutes=50 - n), depot_positions[n // 12], 0)
        for n in range(48)
    ]
    pings += [
        ("brief", START + timedelta(seconds=s), grid_position(0), 0)
        for s in (0, 5, 3605, 7206, 7207, 7208, 10808)
    ]
    rows = []
    for tracker, event_time, (lon, lat), speed in sorted(
        pings, key=lambda ping: ping[1]
    ):
        lag = rng.choices([0, 2, 300, 600, 601, 90_000, -5], [60, 20, 10, 4, 2, 1, 1])[
            0
        ]
        row = dict(
            monitor_id=tracker,
            lon=f"{lon:.6f}",
            lat=f"{lat:.6f}",
            speed=str(speed),
            validate_flag="A",
        )
        rows.append(
            {
                **row,
                "send_date": format_report_time(event_time),
                "received_at": event_time + timedelta(seconds=lag),
            }
        )
    edge_case_values = {
        "monitor_id": [None, ""],
        "lon": [
            None,
            "",
            "NaN",
            "Infinity",
            "1e999",
            "12f",
            "0x1p4",
            " +1.2149e2 ",
            "-121.49",
            "-0.0",
        ],
        "lat": [None, "31.24N", "90"],
        "send_date": [
            None,
            "",
            "Feb 30, 2024 1:00:00 AM",
            "feb 29, 2024 09:30:00 pm",
            "Oct 14, 2043 6:26:03 AM",
        ],
        "speed": [None, "ERR", "-1", "121", "-0", "1.2e2"],
        "validate_flag": [None, "V"],
    }
    rows += [
        {**rng.choice(rows), column: value}
        for column, values in edge_case_values.items()
        for value in values
    ]
    rows += [
        {**row, "received_at": row["received_at"] + timedelta(seconds=200)}
        for row in rng.sample(rows, 60)
    ]
    rows = [{**row, "record_id": record_id} for record_id, row in enumerate(rows)]
    return rows + rng.sample(rows, 60) + [rows[300]] * 80


def to_json_line(record):
    field_to_column = {
        "gpsMonitorId": "monitor_id",
        "lat": "lat",
        "lon": "lon",
        "gpsSendDate": "send_date",
    }
    ingest_metadata = {
        "id": str(record["record_id"] + 3000),
        "gpsDate": format_report_time(record["received_at"]),
    }
    return json.dumps(
        {field: record[column] for field, column in field_to_column.items()}
        | ingest_metadata
    )


def _build_gps_lines(records):
    dated_lines = [
        (f"{record['received_at']:%Y%m%d}", to_json_line(record)) for record in records
    ]
    valid_json = dated_lines[0][1]
    edge_cases = [
        "",
        "  ",
        "[]",
        f"[{valid_json}]",
        "null",
        "{}",
        "# text",
        valid_json[:-1],
        valid_json + " x",
        valid_json + valid_json,
        valid_json.upper(),
    ]
    edge_cases += [
        valid_json.replace('"', "'"),
        '{"last": {"lat": "0"}, ' + valid_json[1:],
    ]
    edge_cases += [valid_json.replace('"lat": "', '"lat": 31.24, "x": "')]
    edge_cases += [
        f"{valid_json},{valid_json}]",
        f"{valid_json},null] junk",
        valid_json + ',{"end_of_line": ""}]',
    ]
    numeric_literals = ("1.50", "1e3", "-0", "007", "1.")
    edge_cases += [
        valid_json.replace(
            '"gpsMonitorId": ', f'"a\\": 1,": [2], "gpsMonitorId": {n} , "b": '
        )
        for n in numeric_literals
    ]
    edge_cases += [
        valid_json.replace('"id": "', f'"id": {n}, "c": "')
        for n in ("99999", '"-1"', '"7\\n"', "9" * 19, "null")
    ]
    dated_lines += [("20240301", body) for body in edge_cases] + [
        ("20240305", "not a report")
    ]
    return [
        dict(entry_id=entry_id, file_day=day, body=body)
        for entry_id, (day, body) in enumerate(dated_lines)
    ]


def _build_fleet():
    assignments = [(tracker, line) for tracker, line, *_ in _build_bus_specs()]
    assignments += [
        (SHARED_ID, "9"),
        ("10-0", "9"),
        (None, "1"),
        ("", "1"),
        ("silent", "10"),
    ]
    return [
        dict(bus_id=bus_id, monitor_id=tracker, line_no=line)
        for bus_id, (tracker, line) in enumerate(assignments)
    ]


def _build_assignment_changes():
    changes = [
        ("1-1", "10", 60, 0),
        ("1-1", "loop", 60, 30),
        ("1-2", None, 90, 0),
        ("1-2", "10", 30, 60),
        ("unknown", "10", 10, 30),
        (None, "1", 0, 0),
        ("", "1", 0, 0),
        ("1-3", "10", None, 60),
        (SHARED_ID, "", 120, 1),
    ]
    rows = [
        dict(
            change_id=change_id,
            monitor_id=tracker,
            line_no=line,
            effective_at=(
                None if minutes is None else START + timedelta(minutes=minutes)
            ),
            recorded_at=START + timedelta(hours=hours),
        )
        for change_id, (tracker, line, minutes, hours) in enumerate(changes)
    ]
    return rows + rows[:2]


def _build_timetable():
    trips = [
        ("1", direction, minutes)
        for direction in (0, 1)
        for minutes in (0, 0, 20, 50, 115, 175, 190, 260)
    ]
    trips += [("10", 0, 30), ("", 0, 10), ("ring", 2, 5), ("no such line", 0, 0)]
    rows = [
        dict(
            trip_id=trip_id,
            line_no=line,
            direction=direction,
            stop_seq=seq,
            planned_at=START + timedelta(minutes=minutes + 2 * seq, microseconds=900),
        )
        for trip_id, (line, direction, minutes) in enumerate(trips)
        for seq in range(1, 8, 1 + trip_id % 3)
    ]
    rows += [
        {**row, "planned_at": row["planned_at"] + timedelta(hours=12)}
        for row in rows[8:10]
    ]
    rows += [{**rows[2], column: None} for column in rows[2]] + [
        {**rows[12], "line_no": "10"}
    ]
    rows = [{**row, "plan_id": plan_id} for plan_id, row in enumerate(rows)]
    return rows + rows[:3]


def write_town_tables(output_dir, seed=11):
    """Write the input tables to ``output_dir`` as Parquet files and return the directory."""
    records = _generate_gps_records(random.Random(seed))
    tables = {
        schemas.GPS_RECORDS: records,
        schemas.GPS_LINES: _build_gps_lines(records),
        schemas.BUS_STOPS: _build_stops(),
        schemas.BUS_FLEET: _build_fleet(),
        schemas.ASSIGNMENT_CHANGES: _build_assignment_changes(),
        schemas.TIMETABLE: _build_timetable(),
    }
    for table, rows in tables.items():
        pq.write_table(to_arrow(table, rows), output_dir / f"{table.name}.parquet")
    return output_dir


def build_straight_line_network(spark, trackers, num_stops=6):
    """Build a network with a single line, L, that serves ``num_stops`` stops from west to east and back."""
    rows = [
        dict(
            line_no="L",
            direction=direction,
            stop_seq=seq,
            stop_name=f"P{stop}",
            lng=grid_position(stop)[0],
            lat=grid_position(stop)[1],
        )
        for direction, stops in enumerate(
            [range(num_stops), reversed(range(num_stops))]
        )
        for seq, stop in enumerate(stops, 1)
    ]
    bus_stops = to_arrow(
        schemas.BUS_STOPS,
        [{**row, "stop_id": stop_id} for stop_id, row in enumerate(rows)],
    )
    buses = [
        dict(bus_id=bus_id, monitor_id=tracker, line_no="L")
        for bus_id, tracker in enumerate(trackers)
    ]
    return Network(
        spark.createDataFrame(bus_stops),
        spark.createDataFrame(to_arrow(schemas.BUS_FLEET, buses)),
    )
