"""Shared helpers for similarity joins: exact deduplication, and clustering links without enumerating pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct

from stopwise.llm.batches import column
from stopwise.operators.graphs import connected_components
from stopwise.operators.joins import LookupTable, lookup_join
from stopwise.operators.lineage import materialize

LINK_SUMMARY_SCHEMA = "id long, links long, root long"


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: Column) -> DataFrame:
    """Drop rows with a null id and keep the row with the minimum ``order_by`` value for each id.

    Duplicates are detected from the id column alone, so full rows are not shuffled when all ids are unique.
    """
    df = df.where(column(id_column).isNotNull())
    id_counts = df.groupBy(column(id_column).alias("id")).count()
    duplicate_ids = LookupTable.of(
        id_counts.where("count > 1").select(col("id").alias(id_column))
    )
    if not duplicate_ids.size_bytes:
        return df
    columns = [column(name) for name in df.columns]
    deduplicated = (
        lookup_join(df, duplicate_ids, [id_column], "left_semi")
        .groupBy(column(id_column).alias("id"))
        .agg(min_by(struct(*columns), struct(order_by)).alias("row"))
    )
    return (
        lookup_join(df, duplicate_ids, [id_column], "left_anti")
        .select(*columns)
        .union(deduplicated.select("row.*"))
    )


def mark_exact_duplicates(df: DataFrame) -> DataFrame:
    """Add ``original`` (the minimum ``id`` with the same ``digest``) and ``copies`` (the row count for that digest).

    Rows with a null digest are treated as unique. The result is materialized without the ``digest`` column.
    """
    df = materialize(df)
    duplicate_groups = (
        df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return materialize(
        lookup_join(df, duplicate_groups, ["digest"], "left")
        .withColumns(
            {
                "original": coalesce("original", "id"),
                "copies": coalesce("copies", lit(1)),
            }
        )
        .drop("digest")
    )


def summarise_tile_links(
    ids: np.ndarray, link_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Summarise the links found by one task as at most one ``LINK_SUMMARY_SCHEMA`` row per item.

    Args:
        ids: The ids of the compared items.
        link_counts: The number of rows linked to each item.
        src, dst: The endpoints of each link, as indices into ``ids``.
    """
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "links": link_counts[has_links],
            "root": ids[roots[has_links]],
        }
    )


def assign_components(members: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the output of ``mark_exact_duplicates``.

    ``link_summaries`` holds the output of all tasks for the canonical (``original``) rows. Exact duplicates are linked
    to each other and inherit the links of their canonical row.
    """
    link_summaries = materialize(link_summaries)
    roots = connected_components(link_summaries.selectExpr("id AS a", "root AS b"))
    link_totals = (
        link_summaries.selectExpr("id AS original", "links", "id AS root")
        .union(roots.selectExpr("node", "0L", "root"))
        .groupBy("original")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    return lookup_join(members, link_totals, ["original"], "left").withColumns(
        {
            "n_links": expr("coalesce(links, 0) + copies - 1"),
            "component_id": coalesce("root", "original"),
        }
    )
