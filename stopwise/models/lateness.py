"""Predict the probability that a run will be late at the time the bus departs from a stop.

The model is a logistic regression on the link's historical statistics and the hour of departure.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stopwise.functions.times import utc_hour
from stopwise.operators.delays import (
    duration_histogram,
    count_late_runs_sql,
    with_standard_time,
)
from stopwise.operators.joins import lookup_join
from stopwise.operators.lineage import materialize, materialize_with_count
from stopwise.operators.matching import LINK_KEY
from stopwise.sinks.parquet import ParquetStore
from stopwise.sources.schemas import Table

LINK_HISTORY = Table(
    "link_history",
    """line_no string, from_stop string, to_stop string, std_ms bigint, limit_ms double, link_runs bigint,
    link_late bigint, mean_log_ms double""",
)
_CLASSIFIER = "lateness_classifier"


def _build_features(df: DataFrame) -> DataFrame:
    """Add ``features``: the link's smoothed log odds of lateness, a typical run's slack, and the one-hot encoded hour."""
    log_odds_sql = "ln((link_late + 1D) / (link_runs - link_late + 1D))"
    slack_sql = "least(greatest(ln(limit_ms + 1000) - mean_log_ms, -1D), 1D)"
    features_sql = f"array({log_odds_sql}, {slack_sql}) || transform(sequence(0, 23), h -> double(h = hour))"
    return df.withColumn("features", array_to_vector(expr(features_sql)))


def train(runs: DataFrame, delay_factor: float, store: ParquetStore) -> bool:
    """Fit and save the model. Return whether there was any training data."""
    by_hour = duration_histogram(runs.withColumn("hour", utc_hour("from_ms")), ["hour"])
    histogram, row_count = materialize_with_count(with_standard_time(by_hour))
    history = histogram.groupBy(*LINK_KEY, "std_ms").agg(
        expr(f"std_ms * {float(delay_factor)}D AS limit_ms"),
        F.sum("runs").alias("link_runs"),
        expr(f"{count_late_runs_sql(delay_factor)} AS link_late"),
        expr("sum(runs * ln(duration_ms + 1000)) / sum(runs) AS mean_log_ms"),
    )
    store.replace(LINK_HISTORY, history)
    if row_count:
        is_late = col("duration_ms") > col("limit_ms")
        examples = lookup_join(
            histogram, store.read(LINK_HISTORY), LINK_KEY
        ).withColumn("label", is_late.cast("double"))
        estimator = LogisticRegression(
            family="binomial", weightCol="runs", regParam=0.01, maxIter=15, tol=1e-4
        )
        model = estimator.fit(
            materialize(_build_features(examples).select("features", "label", "runs"))
        )
        model.write().overwrite().save(f"{store.root}/{_CLASSIFIER}")
    return row_count > 0


def predict(runs: DataFrame, store: ParquetStore) -> DataFrame:
    """Score the runs on links seen in training, adding ``probability`` and the link's ``std_ms`` and ``limit_ms``."""
    model = LogisticRegressionModel.load(f"{store.root}/{_CLASSIFIER}")
    with_history = lookup_join(runs, store.read(LINK_HISTORY), LINK_KEY).withColumn(
        "hour", utc_hour("from_ms")
    )
    scored = model.transform(_build_features(with_history))
    return scored.select(
        *runs.columns,
        "std_ms",
        "limit_ms",
        vector_to_array("probability")[1].alias("probability"),
    )


def backtest(
    runs: DataFrame, delay_factor: float, cutoff_ms: int, store: ParquetStore
) -> DataFrame:
    """Train on the runs that ended before the cutoff. Score those that start at or after it, and add ``late``."""
    runs = materialize(runs)
    test_runs = runs.where(f"from_ms >= {cutoff_ms}")
    if not train(runs.where(f"to_ms < {cutoff_ms}"), delay_factor, store):
        return test_runs.limit(0).selectExpr(
            "*", "0L AS std_ms", "0D AS probability", "false AS late"
        )
    return (
        predict(test_runs, store)
        .selectExpr("*", "duration_ms > limit_ms AS late")
        .drop("limit_ms")
    )
