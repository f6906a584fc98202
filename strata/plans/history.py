"""Reports over the silver history: batches, change tracking and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import changes, quality
from strata.operators.aggregates import rolling_counts
from strata.operators.batches import stamped
from strata.schemas import BATCH_COLUMN
from strata.session import read_table


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_history")


def batch_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per stamped batch: listings, added, removed and changed against the previous batch."""
    return changes.batch_churn(silver(spark, folder))


def history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 dimension of listings (one row per version with validity bounds)."""
    return changes.history_scd2(silver(spark, folder))


def record_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return changes.record_lifetime(silver(spark, folder))


def name_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return changes.name_changes(silver(spark, folder))


def closures_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return changes.closures(silver(spark, folder))


def duplicate_ids_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_ids(silver(spark, folder))


def history_batches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batch_inventory(silver(spark, folder))


def dq_null_rates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_rates(silver(spark, folder))


def whitespace_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.padding_anomalies(silver(spark, folder))


def gold_publish_counts_by_batch_window(spark: SparkSession, folder: str, batches: int = 7) -> DataFrame:
    """Gold counts of every stamped batch beside their mean over the last ``batches`` ones."""
    return rolling_counts(silver(spark, folder), batches)


def type_trend_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct listings per type for every stamped batch."""
    return stamped(silver(spark, folder)).groupBy(BATCH_COLUMN, "brewery_type").agg(
        F.count("*").alias("rows"), F.count_distinct("id").alias("listings")
    )


def anomalous_batch_sizes(spark: SparkSession, folder: str, low: float = 0.8, high: float = 1.25) -> DataFrame:
    """Stamped batches whose row count departs from the median batch size."""
    sizes = stamped(silver(spark, folder)).groupBy(BATCH_COLUMN).agg(F.count("*").alias("rows"))
    median = sizes.select(F.median("rows")).scalar()
    ratio = (F.col("rows") / median).cast("double")
    return sizes.select(BATCH_COLUMN, "rows", ratio.alias("ratio"), ((ratio < low) | (ratio > high)).alias("flagged"))


def approx_distinct_ids_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per country (2 % relative standard error)."""
    return silver(spark, folder).groupBy("country").agg(F.approx_count_distinct("id", 0.02).alias("approx_ids"))


def approx_city_heavy_hitters(spark: SparkSession, folder: str, support: float = 0.02) -> DataFrame:
    """Cities holding at least ``support`` of all rows, with their counts.

    Counting is a partial-then-final hash aggregation, so each task ships one small map of
    per-city counts; the total is a scalar subquery over the same scan.
    """
    h = silver(spark, folder)
    total = h.select(F.count("*")).scalar()
    counts = h.where(F.col("city").isNotNull()).groupBy("city").agg(F.count("*").alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= total * F.lit(support))


BATCH_CHURN_SQL = """
WITH v AS (
  SELECT execution_time, id,
         struct_pack(name, brewery_type, city, state_province, country, phone, website_url, address_1) AS s
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY execution_time, id
      ORDER BY name NULLS FIRST, brewery_type NULLS FIRST, city NULLS FIRST, state_province NULLS FIRST,
               country NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST, address_1 NULLS FIRST) AS rn
    FROM silver_history WHERE execution_time IS NOT NULL
  ) WHERE rn = 1
), b AS (
  SELECT execution_time, lag(execution_time) OVER (ORDER BY execution_time) AS previous_batch
  FROM (SELECT DISTINCT execution_time FROM v)
), pairs AS (
  SELECT b.execution_time, b.previous_batch, c.id AS cid, p.id AS pid, c.s AS cs, p.s AS ps
  FROM b
  LEFT JOIN v c ON c.execution_time = b.execution_time
  FULL JOIN v p ON p.execution_time = b.previous_batch AND p.id = c.id
)
SELECT b.execution_time, b.previous_batch,
       (SELECT count(*) FROM v WHERE v.execution_time = b.execution_time) AS listings,
       CASE WHEN b.previous_batch IS NULL THEN 0 ELSE
         (SELECT count(*) FROM v c WHERE c.execution_time = b.execution_time
            AND NOT EXISTS (SELECT 1 FROM v p WHERE p.execution_time = b.previous_batch AND p.id = c.id)) END AS added,
       CASE WHEN b.previous_batch IS NULL THEN 0 ELSE
         (SELECT count(*) FROM v p WHERE p.execution_time = b.previous_batch
            AND NOT EXISTS (SELECT 1 FROM v c WHERE c.execution_time = b.execution_time AND p.id = c.id)) END AS removed,
       CASE WHEN b.previous_batch IS NULL THEN 0 ELSE
         (SELECT count(*) FROM v c JOIN v p ON p.id = c.id
            WHERE c.execution_time = b.execution_time AND p.execution_time = b.previous_batch
              AND c.s IS DISTINCT FROM p.s) END AS changed
FROM b
"""

HISTORY_BATCHES_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM silver_history GROUP BY ALL)
SELECT execution_time, sum(n)::BIGINT AS rows, count(DISTINCT id) AS distinct_ids,
       (sum(n) - count(*))::BIGINT AS repeated_rows, count(DISTINCT country) AS countries,
       coalesce(sum(CASE WHEN country IS NULL THEN n END), 0)::BIGINT AS null_country_rows,
       coalesce(execution_time = (SELECT max(execution_time) FROM silver_history), false) AS is_latest
FROM d GROUP BY execution_time ORDER BY execution_time NULLS FIRST
"""

DUPLICATE_IDS_IN_BATCH_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM silver_history WHERE execution_time IS NOT NULL GROUP BY ALL)
SELECT execution_time, id, sum(n)::BIGINT AS copies, count(*) AS distinct_versions, count(*) = 1 AS identical
FROM d GROUP BY execution_time, id HAVING sum(n) > 1
"""

RECORD_LIFETIME_SQL = """
WITH b AS (SELECT execution_time, row_number() OVER (ORDER BY execution_time) AS no
           FROM (SELECT DISTINCT execution_time FROM silver_history WHERE execution_time IS NOT NULL)),
p AS (SELECT DISTINCT s.id, b.execution_time, b.no FROM silver_history s JOIN b USING (execution_time))
SELECT id, min(execution_time) AS first_seen, max(execution_time) AS last_seen, count(*) AS batches,
       (max(no) - min(no) + 1 - count(*))::BIGINT AS gaps, max(no) = (SELECT max(no) FROM b) AS in_latest
FROM p GROUP BY id
"""

TYPE_TREND_BY_BATCH_SQL = """
SELECT execution_time, brewery_type, count(*) AS rows, count(DISTINCT id) AS listings
FROM silver_history WHERE execution_time IS NOT NULL GROUP BY ALL
"""

GOLD_HISTORY_ALL_BATCHES_SQL = """
SELECT execution_time, brewery_type, state_province, city, count(*) AS aggregated_breweries
FROM silver_history WHERE execution_time IS NOT NULL GROUP BY ALL
"""

ANOMALOUS_BATCH_SIZES_SQL = """
WITH s AS (SELECT execution_time, count(*) AS rows FROM silver_history WHERE execution_time IS NOT NULL GROUP BY 1)
SELECT execution_time, rows, rows / (SELECT median(rows) FROM s) AS ratio,
       (rows / (SELECT median(rows) FROM s) < 0.8 OR rows / (SELECT median(rows) FROM s) > 1.25) AS flagged
FROM s
"""

NAME_CHANGE_LOG_SQL = """
WITH v AS (
  SELECT execution_time, id,
         struct_pack(name, brewery_type, city, state_province, country, phone, website_url, address_1) AS s
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY execution_time, id
      ORDER BY name NULLS FIRST, brewery_type NULLS FIRST, city NULLS FIRST, state_province NULLS FIRST,
               country NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST, address_1 NULLS FIRST) AS rn
    FROM silver_history WHERE execution_time IS NOT NULL
  ) WHERE rn = 1
), l AS (
  SELECT id, execution_time, s.name AS name,
         lag(s.name) OVER (PARTITION BY id ORDER BY execution_time) AS old_name,
         lag(execution_time) OVER (PARTITION BY id ORDER BY execution_time) AS prev
  FROM v
)
SELECT id, execution_time AS changed_at, old_name, name AS new_name
FROM l WHERE prev IS NOT NULL AND name IS DISTINCT FROM old_name
"""

DQ_NULL_RATES_SQL = """
WITH base AS (
  SELECT execution_time, row_number() OVER () AS rid,
         id, name, brewery_type, address_1, address_2, address_3, street, city, state,
         state_province, postal_code, longitude::VARCHAR AS longitude, latitude::VARCHAR AS latitude,
         phone, website_url, country
  FROM silver_history
), u AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (v FOR "column" IN (
    id, name, brewery_type, address_1, address_2, address_3, street, city, state, state_province,
    postal_code, longitude, latitude, phone, website_url, country))
)
SELECT execution_time, "column", count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       CASE WHEN "column" IN ('longitude', 'latitude') THEN 0
            ELSE count(*) FILTER (WHERE v = '') END AS empties,
       (count(*) FILTER (WHERE v IS NULL))::DOUBLE / count(*) AS null_rate
FROM u GROUP BY execution_time, "column"
"""


def listing_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per stamped batch, how many listings changed type, by (from, to) pair.

    Versions are chosen as for churn; a listing's type is compared with its previous
    appearance after Unicode trimming and lower-casing ('' counts as null).
    """
    from pyspark.sql import Window

    from strata.functions.text import norm_key, null_if_empty
    from strata.operators.batches import batch_versions

    v = batch_versions(silver(spark, folder)).select(
        BATCH_COLUMN, "id", null_if_empty(norm_key("brewery_type")).alias("_type")
    )
    w = Window.partitionBy("id").orderBy(BATCH_COLUMN)
    moves = v.select(
        BATCH_COLUMN, F.lag("_type").over(w).alias("from_type"), F.col("_type").alias("to_type"),
        F.lag(BATCH_COLUMN).over(w).alias("_prev"),
    ).where(F.col("_prev").isNotNull() & ~F.col("from_type").eqNullSafe(F.col("to_type")))
    return moves.groupBy(BATCH_COLUMN, "from_type", "to_type").agg(F.count("*").alias("listings"))

GOLD_EXPORT_BY_COUNTRY_SQL = """
SELECT country, brewery_type, state_province, city, count(*) AS aggregated_breweries
FROM silver_history WHERE execution_time = (SELECT max(execution_time) FROM silver_history)
GROUP BY ALL
"""

HISTORY_COMPACTION_SQL = """
SELECT * FROM silver_history
"""

CLOSURES_TIMELINE_SQL = """
WITH v AS (
  SELECT execution_time, id, brewery_type FROM (
    SELECT *, row_number() OVER (
      PARTITION BY execution_time, id
      ORDER BY name NULLS FIRST, brewery_type NULLS FIRST, city NULLS FIRST, state_province NULLS FIRST,
               country NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST, address_1 NULLS FIRST) AS rn
    FROM silver_history WHERE execution_time IS NOT NULL
  ) WHERE rn = 1
), b AS (
  SELECT execution_time, row_number() OVER (ORDER BY execution_time) AS no
  FROM (SELECT DISTINCT execution_time FROM v)
), n AS (
  SELECT v.*, b.no,
         lag(brewery_type) OVER (PARTITION BY id ORDER BY b.no) AS prev_type,
         lag(b.no) OVER (PARTITION BY id ORDER BY b.no) AS prev_no,
         lead(b.no) OVER (PARTITION BY id ORDER BY b.no) AS next_no
  FROM v JOIN b USING (execution_time)
)
SELECT execution_time, id, 'closed' AS event, prev_type AS previous_type FROM n
WHERE lower(regexp_replace(brewery_type, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')) = 'closed'
  AND prev_no IS NOT NULL
  AND lower(regexp_replace(prev_type, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')) IS DISTINCT FROM 'closed'
UNION ALL
SELECT b.execution_time, n.id, 'vanished', n.brewery_type FROM n JOIN b ON b.no = n.no + 1
WHERE n.next_no IS NULL OR n.next_no <> n.no + 1
"""

GOLD_PUBLISH_COUNTS_BY_BATCH_WINDOW_SQL = """
WITH batches AS (SELECT execution_time, row_number() OVER (ORDER BY execution_time) AS batch_no
                 FROM (SELECT DISTINCT execution_time FROM silver_history WHERE execution_time IS NOT NULL)),
     counts AS (SELECT batch_no, brewery_type, state_province, city, count(*) AS n
                FROM silver_history JOIN batches USING (execution_time) GROUP BY ALL)
SELECT b.execution_time, c.brewery_type, c.state_province, c.city,
       coalesce(sum(c.n) FILTER (c.batch_no = b.batch_no), 0)::BIGINT AS aggregated_breweries,
       least(b.batch_no, 7) AS window_batches, sum(c.n)::BIGINT AS window_total, sum(c.n) / least(b.batch_no, 7) AS window_mean
FROM batches b JOIN counts c ON c.batch_no BETWEEN b.batch_no - 6 AND b.batch_no
GROUP BY b.execution_time, b.batch_no, c.brewery_type, c.state_province, c.city
"""

HISTORY_GAP_REPAIR_SQL = """
WITH versions AS (
       SELECT execution_time, id, name, brewery_type, city, state_province, country, phone, website_url, address_1
       FROM silver_history WHERE execution_time IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY execution_time, id
                                  ORDER BY name NULLS FIRST, brewery_type NULLS FIRST, city NULLS FIRST, state_province NULLS FIRST,
                                           country NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST, address_1 NULLS FIRST) = 1),
     spans AS (SELECT id, min(execution_time) AS first_seen, max(execution_time) AS last_seen FROM versions GROUP BY id),
     wanted AS (SELECT b.execution_time, s.id FROM (SELECT DISTINCT execution_time FROM versions) b
                JOIN spans s ON b.execution_time BETWEEN s.first_seen AND s.last_seen)
SELECT w.execution_time, w.id, v.name, v.brewery_type, v.city, v.state_province, v.country, v.phone, v.website_url, v.address_1,
       v.execution_time <> w.execution_time AS filled
FROM wanted w ASOF JOIN versions v ON w.id = v.id AND w.execution_time >= v.execution_time
"""
