"""Sessionization of tracker pings by inactivity gap.

Time slots are as long as the maximum allowed gap, so no session boundary can fall between pings in the
same slot. Sessions can therefore be derived from each slot's span, from its first ping to its last. Spans are
aggregated before the shuffle, so the window that merges them sees one row per slot regardless of ping volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stopwise.functions.times import DAY_MS, floor_ms
from stopwise.operators.joins import lookup_join
from stopwise.rules import Rules

SLOT_KEY = ["monitor_id", "slot_ms"]


def with_slot(
    pings: DataFrame, gap_ms: int, split_at_midnight: bool = False
) -> DataFrame:
    """Add ``slot_ms``, the start of the ping's time slot. With ``split_at_midnight``, slots restart each day."""
    slot_start = (
        expr(f"t_ms - pmod(t_ms, {DAY_MS}) % {gap_ms}")
        if split_at_midnight
        else floor_ms("t_ms", gap_ms)
    )
    return pings.withColumn("slot_ms", slot_start)


def slot_spans(slotted_pings: DataFrame) -> DataFrame:
    """Aggregate ``first_ms``, ``last_ms`` and the number of ``pings`` per tracker and slot."""
    return slotted_pings.groupBy(*SLOT_KEY).agg(
        F.min("t_ms").alias("first_ms"),
        F.max("t_ms").alias("last_ms"),
        count("*").alias("pings"),
    )


def starts_session_sql(
    t_ms: str, previous_ms: str, gap_ms: int, split_at_midnight: bool = False
) -> str:
    """Return a SQL predicate for whether a ping starts a session, given the previous ping's timestamp, if any."""
    allowed_gap = (
        f"least({gap_ms}, pmod({t_ms}, {DAY_MS}))" if split_at_midnight else gap_ms
    )
    return f"coalesce({t_ms} - {previous_ms} > {allowed_gap}, true)"


def sessionize_spans(
    spans: DataFrame, gap_ms: int, split_at_midnight: bool = False
) -> DataFrame:
    """Add ``session_ms``, the start time of each span's session. Spans must be disjoint."""
    window = "PARTITION BY monitor_id ORDER BY first_ms"
    is_session_start = starts_session_sql(
        "first_ms", "previous_ms", gap_ms, split_at_midnight
    )
    return spans.selectExpr(
        "*", f"lag(last_ms) OVER ({window}) AS previous_ms"
    ).selectExpr(
        "*",
        f"max(IF({is_session_start}, first_ms, NULL)) OVER ({window}) AS session_ms",
    )


def session_totals(sessionized_spans: DataFrame) -> DataFrame:
    """Return one row per session with its ``end_ms`` and number of ``pings``."""
    return sessionized_spans.groupBy("monitor_id", "session_ms").agg(
        F.max("last_ms").alias("end_ms"), F.sum("pings").alias("pings")
    )


def sessions(pings: DataFrame, rules: Rules) -> DataFrame:
    """Return the sessions that meet the minimum ping count."""
    spans = sessionize_spans(
        slot_spans(with_slot(pings, rules.session_gap_ms)), rules.session_gap_ms
    )
    return session_totals(spans).where(f"pings >= {rules.min_session_pings}")


def sessionize_pings(
    pings: DataFrame, rules: Rules, split_at_midnight: bool = False
) -> DataFrame:
    """Add ``session_ms`` to the pings, and drop those in sessions below the minimum ping count.

    With ``split_at_midnight``, sessions also end at midnight UTC.
    """
    slotted_pings = with_slot(pings, rules.session_gap_ms, split_at_midnight)
    slot_sessions = (
        sessionize_spans(
            slot_spans(slotted_pings), rules.session_gap_ms, split_at_midnight
        )
        .selectExpr(
            *SLOT_KEY,
            "session_ms",
            "sum(pings) OVER (PARTITION BY monitor_id, session_ms) AS pings",
        )
        .where(f"pings >= {rules.min_session_pings}")
        .drop("pings")
    )
    return lookup_join(slotted_pings, slot_sessions, SLOT_KEY).drop("slot_ms")
