"""Reports over the lake bucket listing (``lake_objects``) and the promotion log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import stamp_from_name
from strata.operators import listing
from strata.session import read_table


def objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_objects")


def latest_snapshot_key(spark: SparkSession, folder: str) -> DataFrame:
    return listing.latest_key(objects(spark, folder))


def require_latest_snapshot_key(spark: SparkSession, folder: str) -> str:
    """The key the silver job reads; raises ``FileNotFoundError`` when there is none."""
    rows = latest_snapshot_key(spark, folder).select("key").take(1)
    if not rows:
        raise FileNotFoundError("no bronze .json snapshot in the lake listing")
    return rows[0]["key"]


def snapshot_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return listing.order_conflicts(objects(spark, folder))


def lake_storage_by_layer(spark: SparkSession, folder: str) -> DataFrame:
    return listing.storage_by_layer(objects(spark, folder))


def silver_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return listing.partition_inventory(objects(spark, folder))


def unpromoted_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return listing.unpromoted(objects(spark, folder), read_table(spark, folder, "promotion_log"))


def promotion_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(spark, folder, "promotion_log").where(F.col("state") == "succeeded")
    sizes = read_table(spark, folder, "silver_history").groupBy("execution_time").agg(F.count("*").alias("_n"))
    name_stamp = stamp_from_name("snapshot")
    j = log.join(sizes, log["execution_time"] == sizes["execution_time"], "left")
    return j.select(
        "run_id", "snapshot", log["execution_time"], name_stamp.alias("name_stamp"),
        (log["execution_time"] == name_stamp).alias("stamp_matches"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("history_rows"),
    )


LATEST_SNAPSHOT_KEY_SQL = """
SELECT key, size, last_modified FROM lake_objects
WHERE starts_with(key, 'bronze/') AND ends_with(key, '.json')
ORDER BY key DESC LIMIT 1
"""

LAKE_STORAGE_BY_LAYER_SQL = """
WITH k AS (
  SELECT *, CASE WHEN strpos(key, '/') > 0 THEN split_part(key, '/', 1) ELSE '' END AS layer,
         regexp_extract(key, '[^/]*$') AS seg
  FROM lake_objects
)
SELECT layer, CASE WHEN strpos(seg, '.') > 0 THEN lower(regexp_extract(seg, '[^.]*$')) ELSE '' END AS kind,
       count(*) AS objects, sum(size)::BIGINT AS bytes, max(last_modified) AS last_modified
FROM k GROUP BY ALL
"""

UNPROMOTED_SNAPSHOTS_SQL = """
SELECT o.key, o.size, o.last_modified,
       (SELECT count(*) FROM promotion_log l WHERE l.snapshot = o.key AND l.state = 'failed') AS failed_attempts
FROM lake_objects o
WHERE starts_with(o.key, 'bronze/') AND ends_with(o.key, '.json')
  AND strpos(substr(o.key, 8), '/') = 0 AND o.size > 2
  AND NOT EXISTS (SELECT 1 FROM promotion_log l WHERE l.snapshot = o.key AND l.state = 'succeeded')
"""

SILVER_PARTITION_INVENTORY_SQL = """
WITH f AS (
  SELECT regexp_extract(key, '^silver/country=([^/]*)/([^/]+)$', 1) AS country_value,
         regexp_extract(key, '^silver/country=([^/]*)/([^/]+)$', 2) AS file, size, last_modified
  FROM lake_objects WHERE regexp_full_match(key, 'silver/country=[^/]*/[^/]+')
)
SELECT country_value,
       count(*) FILTER (WHERE ends_with(file, '.parquet') AND NOT starts_with(file, '.')) AS data_files,
       coalesce(sum(size) FILTER (WHERE ends_with(file, '.parquet') AND NOT starts_with(file, '.')), 0)::BIGINT AS data_bytes,
       count(*) FILTER (WHERE NOT (ends_with(file, '.parquet') AND NOT starts_with(file, '.'))) AS other_files,
       min(last_modified) FILTER (WHERE ends_with(file, '.parquet') AND NOT starts_with(file, '.')) AS first_modified,
       max(last_modified) FILTER (WHERE ends_with(file, '.parquet') AND NOT starts_with(file, '.')) AS last_modified
FROM f GROUP BY country_value
"""

PROMOTION_LOG_RECONCILE_SQL = """
SELECT l.run_id, l.snapshot, l.execution_time,
       strftime(strptime(regexp_extract(l.snapshot, '(\\d{8}_\\d{6})\\D*$', 1), '%Y%m%d_%H%M%S'), '%Y-%m-%d %H:%M:%S') AS name_stamp,
       l.execution_time = strftime(strptime(regexp_extract(l.snapshot, '(\\d{8}_\\d{6})\\D*$', 1), '%Y%m%d_%H%M%S'), '%Y-%m-%d %H:%M:%S') AS stamp_matches,
       (SELECT count(*) FROM silver_history s WHERE s.execution_time = l.execution_time) AS history_rows
FROM promotion_log l WHERE l.state = 'succeeded'
"""

SNAPSHOT_ORDER_CONFLICTS_SQL = """
WITH c AS (SELECT * FROM lake_objects WHERE starts_with(key, 'bronze/') AND ends_with(key, '.json')),
r AS (
  SELECT key, last_modified, size,
         (row_number() OVER (ORDER BY key DESC))::INT AS name_rank,
         (row_number() OVER (ORDER BY last_modified DESC, key DESC))::INT AS time_rank
  FROM c
)
SELECT * FROM r WHERE name_rank <> time_rank
"""
