"""Service quality metrics: headway regularity, bunching, shared corridors, transfers and running times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    regr_slope,
    sequence,
    sort_array,
    stddev_pop,
    try_divide,
)

from stopwise.functions.times import HOUR_MS, MINUTE_MS, floor_ms, utc_date, utc_hour
from stopwise.operators.headways import APPROACH_KEY, filter_same_service_date
from stopwise.operators.joins import lookup_join, union
from stopwise.operators.lineage import materialize
from stopwise.operators.network import STOP_LIST_KEY
from stopwise.operators.ordered import OrderedGroups, after, before, greatest_before
from stopwise.operators.trips import TRIP_ID_COLUMNS


def compute_headway_regularity(headways: DataFrame) -> DataFrame:
    """Compute headway regularity per stop and date, excluding headways that span midnight.

    A passenger arriving at random is more likely to encounter a long headway than a short one, so
    ``rider_wait_ms`` weights each headway by its length.
    """
    return (
        filter_same_service_date(headways)
        .groupBy(*APPROACH_KEY, "service_date")
        .agg(
            count("*").alias("waits"),
            avg("wait_ms").alias("mean_ms"),
            F.max("wait_ms").alias("max_ms"),
            expr("try_divide(stddev_pop(wait_ms), avg(wait_ms)) AS variation"),
            expr(
                "try_divide(sum(wait_ms * wait_ms), 2 * sum(wait_ms)) AS rider_wait_ms"
            ),
        )
    )


def detect_bunching(arrivals: DataFrame, max_gap_ms: int = MINUTE_MS) -> DataFrame:
    """Return observed arrivals that follow another bus within ``max_gap_ms`` at the same stop of a stop list."""
    stop_key = [*STOP_LIST_KEY, "stop_seq"]
    arrival_key = [*TRIP_ID_COLUMNS, "arrival_no"]
    observed_arrivals = arrivals.where("source = 'observed'").select(
        *arrival_key, *stop_key, "t_ms"
    )
    return (
        OrderedGroups.of(observed_arrivals, stop_key, ["t_ms", *arrival_key])
        .window(leader_id=before("monitor_id"), leader_ms=before("t_ms"))
        .rows.selectExpr(
            *observed_arrivals.columns, "leader_id", "t_ms - leader_ms AS gap_ms"
        )
        .where(f"leader_id != monitor_id AND gap_ms <= {max_gap_ms}")
    )


def detect_overtakes(runs: DataFrame) -> DataFrame:
    """Return runs that left a stop after another bus on the same stop list and reached the next stop before it.

    ``overtaken_id`` is the last overtaken bus to arrive, and ``lead_ms`` is how much later it arrived.
    """
    hop_key = [*STOP_LIST_KEY, "from_seq"]
    run_key = [*TRIP_ID_COLUMNS, "run_no"]
    departures = runs.select(
        *run_key, *hop_key, "from_stop", "to_stop", "from_ms", "to_ms"
    )
    return (
        OrderedGroups.of(departures, hop_key, ["from_ms", "to_ms", *run_key])
        .window(slowest=greatest_before("struct(to_ms, monitor_id)"))
        .rows.where("slowest.to_ms > to_ms")
        .selectExpr(
            *departures.columns,
            "slowest.monitor_id AS overtaken_id",
            "slowest.to_ms - to_ms AS lead_ms",
        )
    )


def compute_headway_sensitivity(
    runs: DataFrame, max_gap_ms: int = HOUR_MS, min_runs: int = 10
) -> DataFrame:
    """Regress run duration on departure headway for each hop.

    A bus with a long headway picks up more passengers, loses more time and falls further behind. Where
    ``ms_per_gap_minute`` and ``correlation`` are both high, holding buses to even out headways is worthwhile.
    Either metric is null when the times don't vary enough to define it.
    """
    hop_key = [*STOP_LIST_KEY, "from_seq", "from_stop", "to_stop"]
    return (
        OrderedGroups.of(
            runs.select(*hop_key, "from_ms", "duration_ms"),
            hop_key,
            ["from_ms", "duration_ms"],
        )
        .window(leader_ms=before("from_ms"))
        .rows.withColumn("gap_ms", col("from_ms") - col("leader_ms"))
        .where(col("gap_ms") <= max_gap_ms)
        .groupBy(*hop_key)
        .agg(
            count("*").alias("runs"),
            avg("gap_ms").alias("mean_gap_ms"),
            (regr_slope("duration_ms", "gap_ms") * MINUTE_MS).alias(
                "ms_per_gap_minute"
            ),
            # Spark's corr() fails on a constant column.
            try_divide(
                covar_pop("duration_ms", "gap_ms"),
                stddev_pop("duration_ms") * stddev_pop("gap_ms"),
            ).alias("correlation"),
        )
        .where(col("runs") >= min_runs)
    )


def compute_corridor_headways(runs: DataFrame) -> DataFrame:
    """Compute combined headways per date for segments served by multiple lines."""
    corridor_key = ["from_stop", "to_stop", "service_date"]
    traversals = runs.withColumn("service_date", utc_date("to_ms")).select(
        *corridor_key, "to_ms", "line_no"
    )
    return (
        OrderedGroups.of(traversals, corridor_key, ["to_ms"])
        .window(previous_ms=before("to_ms"))
        .rows.groupBy(*corridor_key)
        .agg(
            sort_array(collect_set("line_no")).alias("line_nos"),
            count("*").alias("runs"),
            expr("avg(to_ms - previous_ms) AS mean_gap_ms"),
            expr("max(to_ms - previous_ms) AS max_gap_ms"),
        )
        .where("size(line_nos) > 1")
    )


def compute_transfer_waits(
    arrivals: DataFrame, max_wait_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Compute the wait from each line's arrivals to the next bus of every other line at the same stop.

    To avoid a pairwise self-join, each arrival is replicated onto the timeline of every line at its stop, either
    as a bus of that line or as a transfer to be matched to the next bus. Timelines are partitioned into time
    buckets of ``max_wait_ms``, each of which also includes the first bus of the next bucket. Group sizes are
    derived from the stop's arrivals, so the timelines need not be materialized just to count them.
    """
    arrival_counts = materialize(
        arrivals.groupBy("stop_name", col("line_no").alias("from_line"), "t_ms").agg(
            count("*").alias("arrivals")
        )
    ).withColumn("slot_ms", floor_ms("t_ms", max_wait_ms))
    stop_lines = arrival_counts.selectExpr(
        "stop_name", "from_line AS to_line"
    ).distinct()
    next_buses = (
        arrival_counts.groupBy(
            "stop_name", "from_line", (col("slot_ms") - max_wait_ms).alias("slot_ms")
        )
        .agg(F.min("t_ms").alias("t_ms"))
        .withColumn("to_line", col("from_line"))
    )
    replicated_arrivals = lookup_join(arrival_counts, stop_lines, ["stop_name"])
    timelines = union(replicated_arrivals, next_buses).selectExpr(
        "*", "from_line = to_line AS is_bus"
    )
    group_sizes = arrival_counts.groupBy("stop_name", "slot_ms").count()
    return (
        OrderedGroups.of(
            timelines,
            ["stop_name", "slot_ms", "to_line"],
            ["t_ms", "is_bus"],
            sizes=group_sizes,
        )
        .window(bus_ms=after("IF(is_bus, t_ms, NULL)"))
        .rows.where("NOT is_bus")
        .selectExpr(
            "*", f"IF(bus_ms - t_ms <= {max_wait_ms}, arrivals, 0) AS connected"
        )
        .groupBy("stop_name", "from_line", "to_line")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("connected").alias("connected"),
            expr(
                "try_divide(sum(connected * (bus_ms - t_ms)), sum(connected)) AS mean_wait_ms"
            ),
        )
    )


def compute_running_times(timed_trips: DataFrame) -> DataFrame:
    """Compute end-to-end running times by stop list and departure hour, using trips that reach every stop."""
    is_complete = "size(array_distinct(arrivals.stop_seq)) = stop_count"
    return (
        timed_trips.where("arrivals IS NOT NULL")
        .selectExpr(
            "*",
            f"IF({is_complete}, element_at(arrivals, -1).t_ms - arrivals[0].t_ms, NULL) AS running_ms",
        )
        .groupBy(*STOP_LIST_KEY, utc_hour("arrivals[0].t_ms").alias("hour"))
        .agg(
            count("*").alias("trips"),
            count("running_ms").alias("complete_trips"),
            F.min("running_ms").alias("min_ms"),
            avg("running_ms").alias("mean_ms"),
            F.max("running_ms").alias("max_ms"),
        )
    )


def count_buses_in_service(
    trips: DataFrame, interval_ms: int = 15 * MINUTE_MS
) -> DataFrame:
    """Count active buses per line at fixed intervals. A tracker's trips never overlap, so each bus counts once."""
    sample_times = sequence(
        floor_ms("start_ms", interval_ms),
        col("end_ms"),
        lit(interval_ms).cast("bigint"),
    )
    return (
        trips.withColumn("mark_ms", explode(sample_times))
        .where("start_ms <= mark_ms AND mark_ms < end_ms")
        .groupBy("line_no", "mark_ms")
        .agg(
            count("*").alias("buses"),
            expr("count_if(direction = 0) AS toward"),
            expr("count_if(direction = 1) AS away"),
        )
    )
