"""Cluster links by the length and variability of their run times."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from stopwise.operators.lineage import materialize_with_metrics
from stopwise.operators.matching import LINK_KEY

_FEATURES = {
    "log_median": "ln(p50_ms)",
    "log_tail": "ln(p95_ms / p50_ms)",
    "best_share": "min_ms / p50_ms",
}


def cluster_links(
    percentiles: DataFrame, num_clusters: int = 4, min_runs: int = 5, seed: int = 7
) -> DataFrame:
    """Run k-means on the standardised features of links with at least ``min_runs`` runs.

    Clusters are numbered by their typical run time, shortest first.
    """
    links = percentiles.where(f"runs >= {min_runs} AND p50_ms > 0").selectExpr(
        *LINK_KEY, *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
    )
    stats_sql = ", ".join(
        f"array(avg({name}), stddev_pop({name}))" for name in _FEATURES
    )
    links, feature_stats = materialize_with_metrics(
        links, f"to_json(array({stats_sql}))"
    )
    feature_stats = json.loads(feature_stats)
    if not any(stddev for _, stddev in feature_stats):
        return links.withColumn("cluster_no", lit(0))
    scaled = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    )
    with_features = links.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(with_features)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(with_features).select(
        *links.columns, cluster_ranks[col("prediction")].alias("cluster_no")
    )
