"""Separate devices that report under the same tracker id, such as a factory default.

Each device numbers its reports with its own sequence counter. A report is linked to its predecessor by that
counter if a bus could have covered the distance in the elapsed time. Each chain of links is the track of a
single device. An ambiguous link starts a new track, because a fragmented track does less harm than one that
mixes buses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from stopwise.functions.geodesy import distance_m
from stopwise.functions.times import MINUTE_MS, floor_ms, utc_date
from stopwise.operators.graphs import find_chain_heads
from stopwise.operators.joins import LookupTable, lookup_join, union
from stopwise.operators.lineage import materialize
from stopwise.operators.proximity import join_within_distance
from stopwise.sources.gps import PING_COLUMNS, clean_pings, filter_on_grid

_COUNTER_PERIOD = 256
_TOP_SPEED_M_PER_MS = 120 / 3600
_GPS_ERROR_M = 50

# A link may skip up to two missing reports.
_MAX_STEPS = 3
_MAX_LINK_MS = 100_000
# Only reports near the start of a time slot need to be replicated to the previous slot.
_SLOT_MS = 4 * _MAX_LINK_MS


def find_shared_ids(pings: DataFrame, min_fraction: float = 0.1) -> DataFrame:
    """Return the ids whose positions are too far apart for one bus in at least ``min_fraction`` of any date's minutes."""
    spread_m = distance_m("west", "south", "east", "north")
    return (
        pings.groupBy("monitor_id", floor_ms("t_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            F.min("lon").alias("west"),
            F.min("lat").alias("south"),
            F.max("lon").alias("east"),
            F.max("lat").alias("north"),
        )
        .groupBy("monitor_id", utc_date("minute_ms").alias("service_date"))
        .agg(
            avg((spread_m > _TOP_SPEED_M_PER_MS * MINUTE_MS).cast("int")).alias("share")
        )
        .where(col("share") >= min_fraction)
        .select("monitor_id")
        .distinct()
    )


def assign_device_tracks(records: DataFrame) -> DataFrame:
    """Deduplicate the geolocated reports of shared ids and add ``track_id``, the minimum record id in each track.

    Rows with the same ``record_id`` must be exact duplicates.
    """
    with_counter = records.withColumn(
        "counter", pmod(col("data_sequence").try_cast("int"), _COUNTER_PERIOD)
    )
    pings = filter_on_grid(clean_pings(with_counter, ["record_id", "counter"]))
    reports = materialize(
        lookup_join(pings, find_shared_ids(pings), ["monitor_id"], "left_semi")
        .groupBy(*PING_COLUMNS, "counter")
        .agg(F.min("record_id").alias("record_id"))
    )
    heads = find_chain_heads(_link_reports(reports))
    roots = LookupTable.of(
        heads.groupBy("head").agg(least("head", F.min("node")).alias("root"))
    )
    tracks = union(
        lookup_join(heads, roots, ["head"]).selectExpr("node AS record_id", "root"),
        roots.rows.selectExpr("head AS record_id", "root"),
    )
    return reports.join(tracks, "record_id", "left").select(
        "record_id", *PING_COLUMNS, coalesce("root", "record_id").alias("track_id")
    )


def _link_reports(reports: DataFrame) -> DataFrame:
    """Return pairs of a report ``a`` and its successor ``b`` where each is the other's unambiguous best match."""
    return _select_unambiguous_best(
        _select_unambiguous_best(
            _find_candidate_pairs(reports).select("a", "b", "steps", "metres"), "b"
        ),
        "a",
    )


def _select_unambiguous_best(candidates: DataFrame, report_col: str) -> DataFrame:
    """Select each report's best candidate by steps, then distance, unless the runner-up ties within GPS error.

    Spark keeps only the top two candidates per report in each task before the shuffle.
    """
    rank_window = Window.partitionBy(report_col).orderBy("steps", "metres", "a", "b")
    return (
        candidates.withColumn("rank", row_number().over(rank_window))
        .where("rank <= 2")
        .withColumn("rival", lead(struct("steps", "metres")).over(rank_window))
        .where(
            f"rank = 1 AND (rival IS NULL OR rival.steps > steps OR rival.metres > metres + {_GPS_ERROR_M})"
        )
        .drop("rank", "rival")
    )


def _find_candidate_pairs(reports: DataFrame) -> DataFrame:
    """Find the candidate predecessors ``a`` of each report ``b``.

    Reports are joined on counter, time slot and map tile, so each is compared with only a small fraction of
    the devices that share its id within a few kilometres.
    """
    join_key = ["monitor_id", "counter", "slot_ms"]
    with_slot = reports.where(col("counter").isNotNull()).withColumn(
        "slot_ms", floor_ms("t_ms", _SLOT_MS)
    )
    predecessors = with_slot.selectExpr(
        *join_key,
        "record_id AS a",
        "t_ms AS from_ms",
        "lon AS place_lon",
        "lat AS place_lat",
    )
    slots_sql = f"IF(t_ms - slot_ms < {_MAX_LINK_MS}, array(slot_ms - {_SLOT_MS}, slot_ms), array(slot_ms))"
    successors = (
        with_slot.withColumnRenamed("record_id", "b")
        .withColumn("steps", explode(sequence(lit(1), lit(_MAX_STEPS))))
        .withColumn("counter", pmod(col("counter") - col("steps"), _COUNTER_PERIOD))
        .withColumn("slot_ms", explode(expr(slots_sql)))
    )
    elapsed_ms = col("t_ms") - col("from_ms")
    return join_within_distance(
        successors,
        predecessors,
        _TOP_SPEED_M_PER_MS * _MAX_LINK_MS + _GPS_ERROR_M,
        join_key,
    ).where(
        elapsed_ms.between(1, _MAX_LINK_MS)
        & (col("metres") <= _TOP_SPEED_M_PER_MS * elapsed_ms + _GPS_ERROR_M)
    )
