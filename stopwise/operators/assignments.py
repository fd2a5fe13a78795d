"""Resolve tracker-to-line assignments from the registry and either the dispatch change log or the GPS tracks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from stopwise.functions.times import utc_date
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.ordered import OrderedGroups, before

IS_USABLE_CHANGE = "coalesce(monitor_id, '') != '' AND effective_at IS NOT NULL"


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes, keeping each tracker's latest row by ``effective_at``, then ``change_id``.

    Both inputs have ``monitor_id``, ``line_no``, ``change_id`` and ``effective_at``. The last two are null
    in registry rows, so any change overrides them. An unassignment is kept as a tombstone with a
    null line, so that a late-arriving older change can't undo it. The merge is idempotent.
    """
    return (
        current.unionByName(changes.select(*current.columns))
        .groupBy("monitor_id")
        .agg(expr("max(struct(effective_at, change_id, line_no)) AS deciding"))
        .selectExpr(
            "monitor_id",
            "deciding.line_no",
            "deciding.change_id",
            "deciding.effective_at",
        )
    )


def assignments_as_of(
    pings: DataFrame, trackers: LookupTable, changes: DataFrame
) -> DataFrame:
    """Add the ``change_id`` and ``line_no`` in effect at each ping's timestamp.

    Pings of trackers with no changes take their line from the registry. Only the remaining pings are
    sorted for the as-of join, which matches each to the latest change at or before its timestamp.
    """
    changes = changes.where(IS_USABLE_CHANGE).selectExpr(
        "monitor_id",
        "unix_micros(effective_at) AS at_us",
        "false AS is_ping",
        "struct(change_id, line_no) AS change",
    )
    changed_ids = LookupTable.of(changes.select("monitor_id").distinct())
    timeline = (
        lookup_join(pings, changed_ids, ["monitor_id"], "left_semi")
        .selectExpr("*", "t_ms * 1000 AS at_us", "true AS is_ping")
        .unionByName(changes, allowMissingColumns=True)
    )
    with_change = (
        OrderedGroups.of(timeline, ["monitor_id"], ["at_us", "is_ping", "change"])
        .window(in_force=before("change"))
        .rows.where("is_ping")
        .select(*pings.columns, "in_force")
    )
    all_pings = with_change.unionByName(
        lookup_join(pings, changed_ids, ["monitor_id"], "left_anti"),
        allowMissingColumns=True,
    )
    return lookup_join(all_pings, trackers, ["monitor_id"], "left").selectExpr(
        *pings.columns,
        "in_force.change_id",
        "IF(in_force IS NULL, line_no, in_force.line_no) AS line_no"
    )


def assignments_as_driven(
    pings: DataFrame, trackers: LookupTable, inferred: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Add the ``line_no`` that each ping's bus drove on that UTC date.

    Use the ``best_line`` for the tracker and ``service_date`` in ``inferred`` if its ``score`` is at least
    ``min_score``, and otherwise fall back to the registered line. Only dates that differ from the registry are joined.
    """
    corrections = inferred.where((col("score") >= min_score) & ~col("agrees"))
    join_key = ["monitor_id", "service_date"]
    registered = lookup_join(pings, trackers, ["monitor_id"], "left").withColumn(
        "service_date", utc_date("t_ms")
    )
    return lookup_join(
        registered, corrections.select(*join_key, "best_line"), join_key, "left"
    ).select(*pings.columns, coalesce("best_line", "line_no").alias("line_no"))
