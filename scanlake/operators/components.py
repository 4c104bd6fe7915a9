"""Connected components of members linked, directly or transitively, by shared tokens."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, xxhash64

from scanlake.operators.frames import skew_safe_join
from scanlake.scratch import checkpoint, materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the distinct (``member``, ``token``) edges with their component label, ``group``.

    Null tokens do not connect members. Each iteration merges every member into the member with
    the lowest random priority among those it shares a token with, and drops tokens that no longer
    connect two members. This removes a constant fraction of the members, so even long chains
    converge in O(log n) iterations (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Tokens are only aggregated and joined back with a salt, so a hot token causes
    neither a pairwise explosion nor a skewed task.
    """
    edges = checkpoint(edges.select("member", "token").distinct())
    remaining_edges = edges.filter(isnotnull("token"))
    merge_mappings = []
    for seed in count():
        priority = struct(xxhash64("member", lit(seed)).alias("draw"), "member")
        shared_tokens = materialize(
            remaining_edges.groupBy("token")
            .agg(F.min(priority).alias("first"), F.count("*").alias("members"))
            .filter(col("members") > 1)
            .drop("members"),
            "shared_tokens",
        )
        if shared_tokens.isEmpty():
            break
        active_edges = checkpoint(
            skew_safe_join(remaining_edges, shared_tokens, ["token"], ["member"])
        )
        merge_targets = active_edges.groupBy("member").agg(
            F.min("first")["member"].alias("group")
        )
        merge_mappings.append(materialize(merge_targets, "merges"))
        merged_edges = skew_safe_join(
            active_edges, merge_mappings[-1], ["member"], ["token"]
        )
        remaining_edges = merged_edges.select(
            col("group").alias("member"), "token"
        ).distinct()

    initial_labels = edges.withColumn("group", col("member"))
    if not merge_mappings:
        return initial_labels
    # Compose the mappings in reverse order, because the later ones are the smallest.
    final_mapping = reduce(
        lambda acc, mapping: materialize(
            _relabel_merged_groups(mapping, acc), "merges"
        ),
        merge_mappings[::-1],
    )
    return _relabel_merged_groups(initial_labels, final_mapping)


def _relabel_merged_groups(
    labeled_df: DataFrame, merge_mapping: DataFrame
) -> DataFrame:
    """Replace each ``group`` with the group it was merged into, if any."""
    group_lookup = merge_mapping.select(
        col("member").alias("group"), col("group").alias("merged_into")
    )
    return (
        skew_safe_join(labeled_df, group_lookup, ["group"], labeled_df.columns, "left")
        .withColumn("group", coalesce("merged_into", "group"))
        .drop("merged_into")
    )
