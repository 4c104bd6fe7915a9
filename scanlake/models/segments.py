"""Cluster hosts with similar vulnerabilities so that they can be patched together."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, size, sqrt

from scanlake.operators.findings import build_host_profiles, get_host_vuln_pairs
from scanlake.scratch import checkpoint, save

NUM_CLUSTERS = 20

_MAX_VOCAB_SIZE = 2**31 - 1


def cluster_hosts(
    archive: DataFrame,
    centroids_path: str,
    num_clusters: int = NUM_CLUSTERS,
    seed: int = 1,
) -> DataFrame:
    """Assign each host a k-means ``cluster`` and its squared ``distance`` to the centroid.

    Each host is an L2-normalized vector of its qids, so clustering depends on the mix of
    vulnerabilities rather than their number. Centroids are saved as a table of (``cluster``,
    ``qid``, ``weight``), where the highest weights show what a cluster's hosts have in common.
    """
    profiles = checkpoint(build_host_profiles(get_host_vuln_pairs(archive)))
    clustered_hosts = checkpoint(_assign_clusters(profiles, num_clusters, seed))
    vector_entries = clustered_hosts.select(
        "ip",
        size("qids").cast("bigint").alias("vulns"),
        "cluster",
        explode("qids").alias("qid"),
    ).withColumn("value", 1 / sqrt("vulns"))
    cluster_means = (
        vector_entries.groupBy("cluster", "qid")
        .agg(F.sum("value").alias("total"))
        .join(clustered_hosts.groupBy("cluster").count(), "cluster")
        .select("cluster", "qid", (col("total") / col("count")).alias("weight"))
    )
    centroids = save(cluster_means, centroids_path)
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(col("weight") ** 2).alias("squared_length")
    )
    squared_distance = greatest(1 - 2 * col("dot") + col("squared_length"), lit(0.0))
    return (
        vector_entries.join(centroids, ["cluster", "qid"])
        .groupBy("ip", "vulns", "cluster")
        .agg(F.sum(col("value") * col("weight")).alias("dot"))
        .join(squared_norms, "cluster")
        .select("ip", "vulns", "cluster", squared_distance.alias("distance"))
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    stages = [
        CountVectorizer(
            inputCol="terms", outputCol="present", vocabSize=_MAX_VOCAB_SIZE
        ),
        Normalizer(inputCol="present", outputCol="features"),
        KMeans(
            k=num_clusters, predictionCol="cluster", initSteps=5, maxIter=50, seed=seed
        ),
    ]
    hosts = profiles.withColumn("terms", col("qids").cast("array<string>"))
    return (
        Pipeline(stages=stages)
        .fit(hosts)
        .transform(hosts)
        .select("ip", "qids", "cluster")
    )
