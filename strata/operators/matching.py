"""Duplicate candidates: near-identical names within a place, and linked-id clusters.

Neither operator compares all pairs of a group. Name matching compares names that become
equal when a few characters are deleted, and clustering links each id to the smallest one
with the same value and shortens the chains until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components


def _with_deletions(df: DataFrame, text: str, k: int) -> DataFrame:
    """One row per way to delete at most ``k`` characters of ``text``, which is replaced by what remains."""
    rows = df.withColumn("_from", F.lit(1))
    for _ in range(k):
        # A position one past the end deletes nothing; ascending positions take each way once.
        rows = rows.withColumn("_at", F.explode(F.sequence("_from", F.length(text) + 1))).withColumns({
            text: F.concat(
                F.substring(text, F.lit(1), F.col("_at") - 1), F.substring(text, F.col("_at") + 1, F.length(text))
            ),
            "_from": F.col("_at"),
        })
    return rows.drop("_from", "_at")


def similar_names(
    df: DataFrame, block: list[str], text: str, key: str = "id", k: int = 2, opening: int = 32
) -> DataFrame:
    """Pairs ``key_a < key_b`` in the same ``block`` whose ``text`` is within edit distance ``k``.

    Distance is Levenshtein over code points; of a key that repeats, the nearest texts count.
    Two texts within distance ``k`` become equal when at most ``k`` characters are deleted from
    each, and so do their first ``opening`` characters. Candidates share such a remainder, which
    common endings alone don't give, so their number follows that of the similar names. Only
    hashes are shuffled to find them; then the texts themselves are compared.
    A text has up to ``opening ** k / k!`` remainders: for a larger ``k``, choose a shorter opening.
    """
    named = df.select(F.struct(*block).alias("_block"), F.col(key).alias("_key"), F.col(text).alias("_t"))
    named = named.where(F.col("_t").isNotNull()).withColumn("_name", F.xxhash64("_block", "_t"))
    names = named.groupBy("_block", "_t", "_name").agg(F.count("*").alias("_rows"))
    remainders = _with_deletions(names.withColumn("_t", F.substring("_t", 1, opening)), "_t", k).select(
        F.xxhash64("_block", "_t").alias("_rest"), "_name"
    )
    a, b = (remainders.withColumnRenamed("_name", f"_name_{side}") for side in "ab")
    # Spark takes the remainders for as small as the names, so it would broadcast them.
    near = a.hint("merge").join(b, "_rest").where(F.col("_name_a") < F.col("_name_b"))
    near = near.select("_name_a", "_name_b").distinct()
    copied = names.where((F.col("_rows") > 1) & (F.col("_t") != ""))
    copies = copied.select(F.col("_name").alias("_name_a"), F.col("_name").alias("_name_b"))
    a, b = (named.select([F.col(c).alias(f"{c}_{side}") for c in named.columns]) for side in "ab")
    pairs = near.unionByName(copies).join(a, "_name_a").join(b, "_name_b").where(F.col("_block_a") == F.col("_block_b"))
    return (
        pairs.select(
            F.least("_key_a", "_key_b").alias(f"{key}_a"), F.greatest("_key_a", "_key_b").alias(f"{key}_b"),
            F.levenshtein("_t_a", "_t_b", k).alias("distance"),
        )
        .where((F.col(f"{key}_a") < F.col(f"{key}_b")) & (F.col("distance") >= 0))
        .groupBy(f"{key}_a", f"{key}_b")
        .agg(F.min("distance").cast("int").alias("distance"))
    )


def linked_clusters(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Cluster ids that share any attribute value, transitively: ``(id, cluster_id)``.

    ``links`` has columns ``(id, attr)``; ``nodes`` has ``id``. ``cluster_id`` is the smallest id
    of the cluster. Each id is linked to the smallest one with the same value, so the number
    of links doesn't exceed that of the rows.
    """
    least = links.groupBy("attr").agg(F.min("id").alias("least"))
    found = connected_components(links.join(least, "attr").select("id", "least"), "id", "least")
    ids = nodes.select("id").distinct()
    return ids.join(found, ids["id"] == found["node"], "left").select("id", F.coalesce("component", "id").alias("cluster_id"))


def with_component_size(clusters: DataFrame) -> DataFrame:
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
