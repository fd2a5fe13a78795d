"""Parsing, geometry and general helpers for the brute-force reference implementation."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from functools import cache
from types import SimpleNamespace as Row

A, FLAT = 6378137.0, 1 / 298.257223563
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
DAY_MS = 86_400_000


def groups(rows, *keys):
    """Group rows by the named attributes, preserving row order."""
    grouped = defaultdict(list)
    for row in rows:
        grouped[tuple(getattr(row, key) for key in keys)].append(row)
    return grouped


def with_fields(row, **fields):
    return Row(**{**vars(row), **fields})


def distinct(rows, *keys):
    return [group[0] for group in groups(rows, *keys).values()]


def ping_order(ping):
    return ping.t_ms, ping.lon, ping.lat


def day_of(t_ms):
    return date(1970, 1, 1) + timedelta(days=t_ms // DAY_MS)


def hour_of(t_ms):
    return t_ms % DAY_MS // 3_600_000


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None


def nearest_rank_percentile(values, percent):
    ordered = sorted(values)
    return ordered[-(-percent * len(ordered) // 100) - 1]


def parse_number(text):
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse_timestamp_ms(text):
    match = re.fullmatch(
        r"(\w{3}) (\d\d?), (\d{4}) (\d\d?):(\d\d):(\d\d) ([ap])m",
        (text or "").lower(),
        re.ASCII,
    )
    if not match or match[1] not in MONTHS or not 1 <= int(match[4]) <= 12:
        return None
    hour = int(match[4]) % 12 + (12 if match[7] == "p" else 0)
    try:
        parsed = datetime(
            int(match[3]),
            MONTHS.index(match[1]) + 1,
            int(match[2]),
            hour,
            int(match[5]),
            int(match[6]),
        )
    except ValueError:
        return None
    return int(parsed.replace(tzinfo=UTC).timestamp()) * 1000


def decode(monitor_id, lon, lat, send_date):
    ping = Row(
        monitor_id=monitor_id,
        lon=parse_number(lon),
        lat=parse_number(lat),
        t_ms=parse_timestamp_ms(send_date),
        reason=None,
    )
    if not monitor_id:
        ping.reason = "no_monitor"
    elif ping.lon is None or ping.lat is None:
        ping.reason = "bad_position"
    elif ping.t_ms is None:
        ping.reason = "bad_time"
    return ping


def parse_json_object(body):
    """Parse a JSON object, keeping numbers as strings. Return None if the text is not a valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            body, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode_line(body):
    fields = parse_json_object(body)
    if fields is None:
        return Row(reason="bad_json")
    return decode(
        *(fields.get(name) for name in ("gpsMonitorId", "lon", "lat", "gpsSendDate"))
    )


def vincenty(lon1, lat1, lon2, lat2):
    """Return the geodesic distance in metres using Vincenty's iterative inverse formula."""
    b = A * (1 - FLAT)
    u1, u2 = (
        math.atan((1 - FLAT) * math.tan(math.radians(lat))) for lat in (lat1, lat2)
    )
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    lam = delta_lon = math.radians(lon2 - lon1)
    for _ in range(8):
        sin_sigma = math.hypot(c2 * math.sin(lam), c1 * s2 - s1 * c2 * math.cos(lam))
        if sin_sigma == 0:
            return 0.0
        cos_sigma = s1 * s2 + c1 * c2 * math.cos(lam)
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = c1 * c2 * math.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = (
            cos_sigma - 2 * s1 * s2 / cos_sq_alpha if cos_sq_alpha > 1e-15 else 0.0
        )
        coeff_c = FLAT / 16 * cos_sq_alpha * (4 + FLAT * (4 - 3 * cos_sq_alpha))
        lam = delta_lon + (1 - coeff_c) * FLAT * sin_alpha * (
            sigma
            + coeff_c
            * sin_sigma
            * (cos_2sigma_m + coeff_c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
    u_sq = cos_sq_alpha * (A**2 - b**2) / b**2
    coeff_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    coeff_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    correction = cos_sigma * (
        2 * cos_2sigma_m**2 - 1
    ) - coeff_b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (
        4 * cos_2sigma_m**2 - 3
    )
    return (
        b
        * coeff_a
        * (sigma - coeff_b * sin_sigma * (cos_2sigma_m + coeff_b / 4 * correction))
    )


def is_on_grid(lon, lat):
    return 60 <= lon < 160 and 0 <= lat < 90


def mesh_of(lon, lat):
    lat_band = math.floor(1.5 * lat)
    lon_degrees = math.floor(lon)
    return (
        10000 * lat_band
        + 100 * (lon_degrees - 60)
        + 10 * math.floor(8 * (1.5 * lat - lat_band))
        + math.floor(8 * (lon - lon_degrees))
    )


@cache
def mesh_box(mesh, size=100):
    """Return the mesh's west edge, south edge, column count and row count."""
    west = mesh // 100 % 100 + 60 + mesh % 10 / 8
    south = (mesh // 10000 * 8 + mesh // 10 % 10) / 12
    width = vincenty(west, south, west + 1 / 8, south)
    height = vincenty(west, south, west, south + 1 / 12)
    return west, south, max(int(width // size), 1), max(int(height // size), 1)


def cell_of(lon, lat, size=100):
    if not is_on_grid(lon, lat):
        return None
    mesh = mesh_of(lon, lat)
    _, _, columns, rows = mesh_box(mesh, size)
    return (
        f"{mesh}_{math.floor(8 * lon % 1 * columns)}_{math.floor(12 * lat % 1 * rows)}"
    )


def centre_of(cell):
    mesh, column, row = map(int, cell.split("_"))
    west, south, columns, rows = mesh_box(mesh)
    return west + (column + 0.5) / columns / 8, south + (row + 0.5) / rows / 12


def closest_point(x, y, ax, ay, bx, by):
    """Return the planar distance to a segment and the closest point on it."""
    length_sq = (bx - ax) ** 2 + (by - ay) ** 2
    fraction = (
        min(max(((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length_sq, 0), 1)
        if length_sq
        else 0
    )
    px = ax + fraction * (bx - ax)
    py = ay + fraction * (by - ay)
    return math.hypot(x - px, y - py), px, py


def components(nodes, edges):
    """Return the connected components as sets of nodes, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    nodes_by_root = defaultdict(set)
    for node in nodes:
        nodes_by_root[find_root(node)].add(node)
    return list(nodes_by_root.values())
