"""Tests for string parsing, date and time functions, geodesic distances and the spatial grid."""

import math
import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, sqrt

from stopwise.functions.evaluation import computed_once
from stopwise.functions.geodesy import distance_m
from stopwise.functions.grid import (
    cell_centre,
    cell_id,
    cell_key,
    cell_id_to_key,
    mesh_bounds,
    mesh_id,
)
from stopwise.functions.parsing import parse_decimal, parse_report_time_ms
from stopwise.functions.times import (
    floor_ms,
    format_slash_date,
    utc_date,
    utc_hour,
    wall_clock_ms,
)
from stopwise.rules import Rules
from tests.bruteforce import basics
from tests.compare import collect_rows


def evaluate(spark, schema, rows, *columns):
    return collect_rows(spark.createDataFrame(rows, schema).select(*columns))


def test_parse_decimal(spark):
    valid = {
        "1": 1,
        " +1.50 ": 1.5,
        "-.5": -0.5,
        "7.": 7,
        "1e2": 100,
        "1E-2": 0.01,
        "-0.0": 0,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1f",
        "1d",
        "0x1p3",
        "1,5",
        "1 2",
        "1\n",
        "\t1",
        "١",
    ]
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in [*valid, *invalid]],
        "text",
        parse_decimal("text"),
    )
    assert dict(actual) == valid | dict.fromkeys(invalid)
    assert math.copysign(1, dict(actual)["-0.0"]) == 1


def test_parse_decimal_matches_reference_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("9. e+-", repeat=length)
    ]
    actual = evaluate(
        spark, "text string", [(text,) for text in texts], "text", parse_decimal("text")
    )
    assert dict(actual) == {text: basics.parse_number(text) for text in texts}


def test_computed_once_is_not_inlined_into_filters(spark, capsys):
    df = computed_once(spark.range(4), root=sqrt("id"), id=-col("id")).where(
        "root > 0.5 AND root < 1.2"
    )
    df.explain()
    assert capsys.readouterr().out.count("SQRT") == 1
    assert collect_rows(df) == [(1.0, -1)]


def test_parse_report_time(spark):
    valid = {
        "Mar 1, 2024 8:05:09 PM": 1709323509000,
        "mAR 01, 2024 08:05:09 pm": 1709323509000,
        "Jan 1, 1970 12:00:00 AM": 0,
        "Jan 1, 1970 12:00:00 PM": 43_200_000,
        "Dec 31, 1969 11:59:59 PM": -1000,
        "Feb 29, 2024 12:00:00 AM": 1709164800000,
    }
    invalid = [
        None,
        "",
        "Mar 1, 2024",
        "2024-03-01 20:05:09",
        "Feb 29, 2023 1:00:00 AM",
        "Mar 0, 2024 1:00:00 AM",
    ]
    invalid += [
        f"Mar 1, 2024 {time}"
        for time in (
            "0:05:09 AM",
            "13:05:09 PM",
            "8:60:09 PM",
            "8:05:60 PM",
            "8:5:09 PM",
        )
    ]
    invalid += [
        "March 1, 2024 8:05:09 PM",
        "Mrz 1, 2024 8:05:09 PM",
        "Mar 1, 24 8:05:09 PM",
        "Mar 1, 0000 8:05:09 PM",
    ]
    invalid += [
        " Mar 1, 2024 8:05:09 PM",
        "Mar 1, 2024 8:05:09 PM ",
        "Mar 1, 2024 8:05:09 PM\n",
    ]
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in [*valid, *invalid]],
        "text",
        parse_report_time_ms("text"),
    )
    assert dict(actual) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    ("zone", "text", "t_ms", "hour"),
    [
        ("UTC+08:00", "Mar 2, 2024 1:00:00 AM", 1709312400000, 1),
        ("-03:30", "Jan 1, 1970 12:00:00 AM", 12_600_000, 0),
        ("Europe/Berlin", "Oct 27, 2024 2:30:00 AM", 1729989000000, 2),
    ],
)
def test_local_report_time_converts_to_epoch_ms_and_local_hour(
    spark, zone, text, t_ms, hour
):
    df = spark.createDataFrame([(text,)], "text string").select(
        parse_report_time_ms("text", zone).alias("t")
    )
    assert collect_rows(df.select("t", utc_hour(wall_clock_ms("t", zone)))) == [
        (t_ms, hour)
    ]


@pytest.mark.parametrize("zone", ["Mars/Olympus", "+25:00", "UTC'--", "", None])
def test_rules_reject_invalid_time_zone(zone):
    with pytest.raises(ValueError, match="time zone"):
        Rules(time_zone=zone)


def test_calendar_fields_use_utc_before_and_after_epoch(spark):
    fields = (
        utc_date("t"),
        utc_hour("t"),
        floor_ms("t", 60_000),
        format_slash_date(utc_date("t")),
    )
    assert evaluate(spark, "t bigint", [(-1,), (1709251199999,)], *fields) == [
        (date(1969, 12, 31), 23, -60_000, "1969/12/31"),
        (date(2024, 2, 29), 23, 1709251140000, "2024/02/29"),
    ]


@pytest.mark.parametrize(
    ("degrees", "absolute", "relative"),
    [(1e-5, 1e-8, 0), (1.2, 1e-3, 0), (100, 0, 2e-6)],
)
def test_distance_matches_vincenty(spark, degrees, absolute, relative):
    rng = random.Random(1)
    starts = [(rng.uniform(60, 160), rng.uniform(0, 90)) for _ in range(500)] + [
        (60.0, 0.0)
    ]
    pairs = [
        (
            x,
            y,
            x + rng.uniform(-degrees, degrees),
            min(max(y + rng.uniform(-degrees, degrees), 0.0), 89.999),
        )
        for x, y in starts
    ]
    for *pair, metres in evaluate(
        spark, "a double, b double, c double, d double", pairs, "*", distance_m(*"abcd")
    ):
        assert metres == pytest.approx(
            basics.vincenty(*pair), abs=absolute, rel=relative
        )


def test_distance_is_zero_for_same_point_and_null_for_null_input(spark):
    rows = [(121.47, 31.23, 121.47, 31.23), (121.47, 31.23, None, 31.23)]
    assert evaluate(
        spark, "a double, b double, c double, d double", rows, distance_m(*"abcd")
    ) == [(0.0,), (None,)]


def test_mesh_and_cell_ids_respect_grid_bounds(spark):
    off_grid = [
        (59.9, 31.2),
        (160.0, 31.2),
        (121.4, -0.1),
        (121.4, 90.0),
        (1e300, 1e300),
        (None, 31.2),
    ]
    rows = [(121.47, 31.23), (60.0, 0.0), (159.999, 89.999), *off_grid]
    assert evaluate(
        spark, "x double, y double", rows, mesh_id("x", "y"), cell_id("x", "y")
    ) == [
        (466163, "466163_90_69"),
        (0, "0_0_0"),
        (1349977, "1349977_0_91"),
        *[(None, None)] * len(off_grid),
    ]


@pytest.mark.parametrize("size", [50, 100, 200, 500])
def test_mesh_bounds_match_vincenty_in_every_latitude_band(spark, size):
    meshes = [(basics.mesh_of(100.01, (band + 0.5) / 12),) for band in range(1080)]
    for mesh, (west, _, south, _, columns, rows) in evaluate(
        spark, "mesh int", meshes, "mesh", mesh_bounds("mesh", size)
    ):
        assert (west, south, columns, rows) == basics.mesh_box(mesh, size)


@pytest.mark.parametrize("size", [0.01, 100, 50_000])
def test_cell_keys_and_ids_map_one_to_one(spark, size):
    rng = random.Random(3)
    rows = [(rng.uniform(60, 160), rng.uniform(0, 90)) for _ in range(300)]
    rows += [
        (60.0, 0.0),
        (60.124999999, 0.083333333),
        (159.999999999, 89.999999999),
        (0.0, 0.0),
        (1e300, None),
    ]
    cells = spark.createDataFrame(rows, "x double, y double").withColumn(
        "name", cell_id("x", "y", size)
    )
    ids, keys, keys_from_ids = zip(
        *cells.select(
            "name", cell_key("x", "y", size), cell_id_to_key("name")
        ).collect()
    )
    assert keys == keys_from_ids and len(set(keys)) == len(set(ids))


def test_cell_contains_its_centre(spark):
    rng = random.Random(2)
    cells = [
        (basics.cell_of(rng.uniform(60, 160), rng.uniform(0, 90)),) for _ in range(300)
    ]
    centres = spark.createDataFrame(cells, "cell string").withColumn(
        "centre", cell_centre("cell")
    )
    assert centres.where(
        ~col("cell").eqNullSafe(cell_id("centre.lon", "centre.lat"))
    ).isEmpty()


@pytest.mark.parametrize("value", [0, -1, math.nan, math.inf, "100", None])
def test_rules_require_positive_finite_numbers(value):
    with pytest.raises(ValueError, match="cell_size_m"):
        Rules(cell_size_m=value)
