"""Object listings of the lake bucket: ``(key, size, last_modified, etag)``.

Snapshot discovery follows the silver job's rule: the newest snapshot is the greatest
key by name (binary order) among keys under ``bronze/`` ending in ``.json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def snapshot_candidates(objects: DataFrame, prefix: str = "bronze/", suffix: str = ".json") -> DataFrame:
    return objects.where(F.col("key").startswith(prefix) & F.col("key").endswith(suffix))


def latest_key(objects: DataFrame, prefix: str = "bronze/", suffix: str = ".json") -> DataFrame:
    """The single greatest candidate key, with its size and modification time (no row if none)."""
    cands = snapshot_candidates(objects, prefix, suffix)
    return cands.where(F.col("key") == cands.select(F.max("key")).scalar()).select("key", "size", "last_modified")


def order_conflicts(objects: DataFrame) -> DataFrame:
    """Candidates whose rank by name differs from their rank by upload time.

    Candidates are snapshot files, one per run, so ranking them on one partition is cheap.
    """
    cands = snapshot_candidates(objects)
    by_name = Window.orderBy(F.desc("key"))
    by_time = Window.orderBy(F.desc("last_modified"), F.desc("key"))
    return cands.select(
        "key", "last_modified", "size",
        F.row_number().over(by_name).cast("int").alias("name_rank"),
        F.row_number().over(by_time).cast("int").alias("time_rank"),
    ).where(F.col("name_rank") != F.col("time_rank"))


def layer_of(key: Column) -> Column:
    return F.when(F.instr(key, "/") > 0, F.substring_index(key, "/", 1)).otherwise(F.lit(""))


def kind_of(key: Column) -> Column:
    seg = F.substring_index(key, "/", -1)
    return F.when(F.instr(seg, ".") > 0, F.lower(F.substring_index(seg, ".", -1))).otherwise(F.lit(""))


def storage_by_layer(objects: DataFrame) -> DataFrame:
    k = F.col("key")
    return objects.groupBy(layer_of(k).alias("layer"), kind_of(k).alias("kind")).agg(
        F.count("*").alias("objects"), F.sum("size").alias("bytes"), F.max("last_modified").alias("last_modified")
    )


def partition_inventory(objects: DataFrame, layer: str = "silver", column: str = "country") -> DataFrame:
    pat = rf"^{layer}/{column}=([^/]*)/([^/]+)$"
    files = objects.where(F.col("key").rlike(pat)).select(
        F.regexp_extract("key", pat, 1).alias(f"{column}_value"),
        F.regexp_extract("key", pat, 2).alias("_file"), "size", "last_modified",
    )
    data = F.col("_file").endswith(".parquet") & ~F.col("_file").startswith(".")
    return files.groupBy(f"{column}_value").agg(
        F.count_if(data).alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.count_if(~data).alias("other_files"),
        F.min(F.when(data, F.col("last_modified"))).alias("first_modified"),
        F.max(F.when(data, F.col("last_modified"))).alias("last_modified"),
    )


def unpromoted(objects: DataFrame, log: DataFrame) -> DataFrame:
    """Committed snapshots directly under ``bronze/`` with no successful promotion."""
    cands = snapshot_candidates(objects).where(
        ~F.substring(F.col("key"), len("bronze/") + 1, 1 << 20).contains("/") & (F.col("size") > 2)
    )
    ok = log.where(F.col("state") == "succeeded").select(F.col("snapshot").alias("key"))
    failed = log.where(F.col("state") == "failed").groupBy(F.col("snapshot").alias("key")).agg(
        F.count("*").alias("failed_attempts")
    )
    return cands.join(ok, "key", "left_anti").join(failed, "key", "left").select(
        "key", "size", "last_modified", F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts")
    )
