"""Truncate lineage by materializing DataFrames to storage that survives executor loss."""

from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from stopwise.session import ensure_shared_folder, new_work_path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint folder."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize the DataFrame and compute the given aggregates in the same job."""
    observation = Observation()
    metrics = {f"value_{i}": expr(agg_expr) for i, agg_expr in enumerate(agg_exprs)}
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, *map(observation.get.get, metrics)


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows that match the condition."""
    return materialize_with_metrics(df, f"count_if({condition})")
