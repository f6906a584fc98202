"""Reports over the current batch (the rows with the greatest stamp) and its listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import norm_key, norm_text, null_if_empty
from strata.operators import geo, matching, profile, quality
from strata.operators.aggregates import (
    order_by_count, rank_within, rollup_counts, share_within, sql_aggregate,
)
from strata.operators.batches import latest_batch, newest_values
from strata.operators.nearest import nearest_listings
from strata.schemas import BATCH_COLUMN, GOLD_KEYS, GOLD_MEASURE
from strata.session import read_table, shared_dir

PLACE = ["country", "state_province", "city"]


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    return latest_batch(read_table(spark, folder, "silver_history"))


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per id of the current batch (the smallest row in binary order)."""
    return quality.dedup_rows(current_rows(spark, folder))


def latest_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(spark, folder)


def dedup_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    return current_listings(spark, folder)


def gold_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollup_counts(current_rows(spark, folder), GOLD_KEYS, GOLD_MEASURE)


# A predefined analyst aggregate, kept as Spark SQL text; ``{batch}`` is the current batch.
COUNTRY_TYPE_SHARE_SPARK_SQL = """
SELECT country, brewery_type, listings,
       CAST(listings AS DOUBLE) / SUM(listings) OVER (PARTITION BY country) AS share
FROM (SELECT country, brewery_type, COUNT(*) AS listings FROM {batch} GROUP BY country, brewery_type)
ORDER BY country ASC NULLS LAST, listings DESC, brewery_type ASC NULLS LAST
"""


def gold_by_country_type(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per country and type, with each type's share of its country (analyst SQL)."""
    return sql_aggregate(spark, COUNTRY_TYPE_SHARE_SPARK_SQL, batch=current_rows(spark, folder))


def type_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    s = share_within(current_rows(spark, folder), ["state_province"], ["brewery_type"], "listings", "state_total")
    return s.select("state_province", "brewery_type", "listings", "state_total", F.col("share").cast("double"))


def top_cities_per_country(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    rows = current_rows(spark, folder).where(F.col("city").isNotNull())
    counted = rows.groupBy("country", "city").agg(F.count("*").alias("listings"))
    return rank_within(counted, ["country"], "listings", top).select("country", "city", "listings", "rank")


def gold_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Gold counts of the newest batch against the batch before it, in one pass over both."""
    h = read_table(spark, folder, "silver_history")
    top = newest_values(h, BATCH_COLUMN, 2)
    both = h.join(top, BATCH_COLUMN)
    rank = F.col("_rank")
    return both.groupBy(*GOLD_KEYS).agg(
        F.count_if(rank == 1).alias("current_count"), F.count_if(rank == 2).alias("previous_count")
    ).withColumn("delta", F.col("current_count") - F.col("previous_count"))


def gold_as_of(spark: SparkSession, folder: str, as_of: str = "2025-01-15 23:59:59") -> DataFrame:
    """Gold counts of the newest batch stamped at or before ``as_of``."""
    h = read_table(spark, folder, "silver_history")
    chosen = h.where(F.col(BATCH_COLUMN) <= F.lit(as_of)).select(F.max(BATCH_COLUMN)).scalar()
    rows = h.where(F.col(BATCH_COLUMN) == chosen)
    return order_by_count(
        rows.groupBy(*GOLD_KEYS).agg(F.count("*").alias(GOLD_MEASURE)), GOLD_MEASURE, GOLD_KEYS
    ).select(chosen.alias("batch"), *GOLD_KEYS, GOLD_MEASURE)


def case_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.case_variants(current_rows(spark, folder), GOLD_KEYS)


def normalized_gold_counts(spark: SparkSession, folder: str) -> DataFrame:
    listings = current_listings(spark, folder)
    keys = [null_if_empty(norm_key(k)).alias(k) for k in GOLD_KEYS]
    counted = listings.groupBy(*keys).agg(F.count_distinct("id").alias("listings"))
    return order_by_count(counted, "listings", GOLD_KEYS)


def cross_country_city_merge(spark: SparkSession, folder: str) -> DataFrame:
    rows = current_rows(spark, folder)
    g = rows.groupBy("state_province", "city").agg(
        (F.count_distinct("country") + F.max(F.col("country").isNull().cast("int"))).alias("countries"),
        F.count("*").alias("rows"),
    )
    return g.where(F.col("countries") > 1).select(
        "state_province", "city", F.col("countries").cast("bigint"), "rows"
    )


def approx_listing_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of rows per place (country, state, city) in the current batch."""
    qs = [0.5, 0.9, 0.99]
    counts = current_rows(spark, folder).groupBy(*PLACE).agg(F.count("*").alias("n"))
    pct = counts.agg(F.percentile_approx("n", qs, 10000).alias("v"))
    return pct.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def postal_code_formats(spark: SparkSession, folder: str) -> DataFrame:
    rows = current_rows(spark, folder).where(F.col("postal_code").isNotNull())
    s = share_within(rows.withColumn("shape", profile.postal_shape("postal_code")), ["country"], ["shape"],
                     "listings", "_total")
    return s.select("country", "shape", "listings", F.col("share").cast("double"))


def export_current_json_rows(rows: DataFrame) -> DataFrame:
    """Each row as a JSON object with every column, nulls written as JSON null."""
    return rows.select("id", F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("json"))


# ------------------------------------------------------------------ current listings


def geo_bounds_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return geo.bounds(current_listings(spark, folder), ["country", "state_province"])


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return geo.grid_density(current_listings(spark, folder))


def geo_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return geo.outliers(current_listings(spark, folder), ["country", "state_province"])


def impute_missing_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return geo.impute_coordinates(current_listings(spark, folder), PLACE)


def nearby_listing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return geo.nearby_pairs(current_listings(spark, folder), 0.1)


def nearest_competitors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest open listings of every open listing; one without a type counts as open."""
    shared_dir(spark)
    closed = F.coalesce(norm_key("brewery_type") == "closed", F.lit(False))
    return nearest_listings(current_listings(spark, folder).where(~closed), k)


def phone_normalization(spark: SparkSession, folder: str) -> DataFrame:
    rows = current_listings(spark, folder).where(F.col("phone").isNotNull())
    d = profile.phone_digits("phone")
    return rows.select("id", "phone", d.alias("digits"), profile.phone_is_valid(d).alias("valid"))


def website_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = current_listings(spark, folder).where(F.col("website_url").isNotNull())
    hosts = rows.select(profile.website_host("website_url").alias("host"), "country").where(F.col("host").isNotNull())
    return hosts.groupBy("host").agg(F.count("*").alias("listings"), F.count_distinct("country").alias("countries"))


def name_suffix_profile(spark: SparkSession, folder: str) -> DataFrame:
    rows = current_listings(spark, folder)
    return rows.groupBy("brewery_type", profile.name_suffix("name").alias("suffix")).agg(
        F.count("*").alias("listings")
    )


def fuzzy_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    rows = current_listings(spark, folder).where(F.col("city").isNotNull())
    named = rows.select("id", *PLACE, norm_text("name").alias("_n"))
    return matching.similar_names(named, PLACE, "_n", "id", 2)


def entity_resolution_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of ids linked by a valid phone number or a website host."""
    listings = current_listings(spark, folder)
    digits = profile.phone_digits("phone")
    phones = listings.where(profile.phone_is_valid(digits)).select("id", F.concat(F.lit("phone:"), digits).alias("attr"))
    hosts = listings.select("id", F.concat(F.lit("host:"), profile.website_host("website_url")).alias("attr")).where(
        F.col("attr").isNotNull()
    )
    clusters = matching.linked_clusters(phones.unionByName(hosts), listings.select("id"))
    return matching.with_component_size(clusters)


# Reference SQL (DuckDB dialect) for the reports above, over tables registered by name.
# Unicode white space in DuckDB's RE2 syntax: tab to carriage return, U+0085 and \p{Z}.

GOLD_PUBLISH_COUNTS_SQL = """
SELECT brewery_type, state_province, city, count(*) AS aggregated_breweries
FROM silver_history
WHERE execution_time = (SELECT max(execution_time) FROM silver_history)
GROUP BY ALL
ORDER BY aggregated_breweries DESC, brewery_type NULLS LAST, state_province NULLS LAST, city NULLS LAST
"""

LATEST_BATCH_ROWS_SQL = """
SELECT * FROM silver_history WHERE execution_time = (SELECT max(execution_time) FROM silver_history)
"""

CURRENT_LISTINGS_SQL = """
SELECT DISTINCT ON (id) * FROM silver_history
WHERE execution_time = (SELECT max(execution_time) FROM silver_history)
ORDER BY id, name NULLS FIRST, brewery_type NULLS FIRST, address_1 NULLS FIRST, address_2 NULLS FIRST,
         address_3 NULLS FIRST, street NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
         state_province NULLS FIRST, postal_code NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST,
         phone NULLS FIRST, website_url NULLS FIRST, execution_time NULLS FIRST, country NULLS FIRST
"""

GOLD_ROLLUP_SQL = """
SELECT (3 - (grouping(brewery_type) + grouping(state_province) + grouping(city)))::INT AS level,
       brewery_type, state_province, city, count(*) AS aggregated_breweries
FROM silver_history WHERE execution_time = (SELECT max(execution_time) FROM silver_history)
GROUP BY ROLLUP (brewery_type, state_province, city)
"""

TYPE_SHARE_BY_STATE_SQL = """
WITH c AS (
  SELECT state_province, brewery_type, count(*) AS listings FROM silver_history
  WHERE execution_time = (SELECT max(execution_time) FROM silver_history) GROUP BY ALL
)
SELECT *, sum(listings) OVER (PARTITION BY state_province)::BIGINT AS state_total,
       listings / sum(listings) OVER (PARTITION BY state_province) AS share
FROM c
"""

GOLD_BY_COUNTRY_TYPE_SQL = """
WITH c AS (
  SELECT country, brewery_type, count(*) AS listings FROM silver_history
  WHERE execution_time = (SELECT max(execution_time) FROM silver_history) GROUP BY ALL
)
SELECT country, brewery_type, listings, listings / sum(listings) OVER (PARTITION BY country) AS share
FROM c ORDER BY country NULLS LAST, listings DESC, brewery_type NULLS LAST
"""

TOP_CITIES_PER_COUNTRY_SQL = """
WITH c AS (
  SELECT country, city, count(*) AS listings FROM silver_history
  WHERE execution_time = (SELECT max(execution_time) FROM silver_history) AND city IS NOT NULL GROUP BY ALL
), r AS (SELECT *, (rank() OVER (PARTITION BY country ORDER BY listings DESC))::INT AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

GOLD_DAY_OVER_DAY_SQL = """
WITH s AS (SELECT max(execution_time) AS cur FROM silver_history),
p AS (SELECT max(execution_time) AS prev FROM silver_history, s WHERE execution_time < cur)
SELECT brewery_type, state_province, city,
       count(*) FILTER (WHERE execution_time = cur) AS current_count,
       count(*) FILTER (WHERE execution_time = prev) AS previous_count,
       count(*) FILTER (WHERE execution_time = cur) - count(*) FILTER (WHERE execution_time = prev) AS delta
FROM silver_history, s, p WHERE execution_time IN (cur, prev) GROUP BY brewery_type, state_province, city
"""

CROSS_COUNTRY_CITY_MERGE_SQL = """
SELECT state_province, city,
       count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS countries, count(*) AS rows
FROM silver_history WHERE execution_time = (SELECT max(execution_time) FROM silver_history)
GROUP BY ALL HAVING count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1
"""

POSTAL_CODE_FORMATS_SQL = """
WITH c AS (
  SELECT country, regexp_replace(regexp_replace(postal_code, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
         count(*) AS listings
  FROM silver_history
  WHERE execution_time = (SELECT max(execution_time) FROM silver_history) AND postal_code IS NOT NULL
  GROUP BY ALL
)
SELECT *, listings / sum(listings) OVER (PARTITION BY country) AS share FROM c
"""

CASE_VARIANT_GROUPS_SQL = """
WITH e AS (
  SELECT brewery_type, state_province, city, count(*) AS n FROM silver_history
  WHERE execution_time = (SELECT max(execution_time) FROM silver_history) GROUP BY ALL
)
SELECT lower(regexp_replace(brewery_type, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')) AS brewery_type,
       lower(regexp_replace(state_province, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')) AS state_province,
       lower(regexp_replace(city, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')) AS city,
       count(*) AS variants, sum(n)::BIGINT AS rows
FROM e GROUP BY ALL HAVING count(*) > 1
"""

PHONE_NORMALIZATION_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """)
SELECT id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
       length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10
         AND left(regexp_replace(phone, '[^0-9]', '', 'g'), 1) NOT IN ('0', '1') AS valid
FROM d WHERE phone IS NOT NULL
"""

GEO_BOUNDS_BY_STATE_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """)
SELECT country, state_province, count(*) AS listings, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon, avg(latitude) AS mean_lat, avg(longitude) AS mean_lon
FROM d WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
"""

GEO_GRID_DENSITY_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """)
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*) AS listings,
       count(DISTINCT brewery_type) AS types
FROM d WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
"""

NEARBY_LISTING_PAIRS_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """), p AS (
  SELECT id, name, radians(latitude) AS la, radians(longitude) AS lo FROM d
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), x AS (
  SELECT a.id AS id_a, b.id AS id_b, a.name AS na, b.name AS nb,
         2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((b.la - a.la) / 2), 2)
           + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS d
  FROM p a JOIN p b ON a.id < b.id
)
SELECT id_a, id_b, d * 1000.0 AS distance_m,
       lower(regexp_replace(na, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g'))
         = lower(regexp_replace(nb, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')) AS same_name
FROM x WHERE d <= 0.1
"""

WEBSITE_DOMAIN_COUNTS_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """), h AS (
  SELECT country,
         regexp_replace(lower(regexp_replace(
           regexp_extract(CASE WHEN strpos(website_url, '://') > 0
                               THEN substr(website_url, strpos(website_url, '://') + 3) ELSE website_url END,
                          '^[^/?#:]*'),
           '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')), '^www\\.', '') AS host
  FROM d WHERE website_url IS NOT NULL
)
SELECT host, count(*) AS listings, count(DISTINCT country) AS countries FROM h WHERE host <> '' GROUP BY host
"""

NAME_SUFFIX_PROFILE_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """), n AS (
  SELECT brewery_type,
         regexp_replace(lower(regexp_replace(name, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')),
                        '[\\t-\\r\\x{85}\\p{Z}]+', ' ', 'g') AS nn
  FROM d
)
SELECT brewery_type,
       CASE WHEN len(string_split(nn, ' ')) >= 2
            THEN array_to_string(string_split(nn, ' ')[-2:], ' ') ELSE nn END AS suffix,
       count(*) AS listings
FROM n GROUP BY ALL
"""

NORMALIZED_GOLD_COUNTS_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """), n AS (
  SELECT id,
         nullif(lower(regexp_replace(brewery_type, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')), '') AS brewery_type,
         nullif(lower(regexp_replace(state_province, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')), '') AS state_province,
         nullif(lower(regexp_replace(city, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')), '') AS city
  FROM d
)
SELECT brewery_type, state_province, city, count(DISTINCT id) AS listings FROM n GROUP BY ALL
ORDER BY listings DESC, brewery_type NULLS LAST, state_province NULLS LAST, city NULLS LAST
"""

GEO_OUTLIERS_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """), b AS (
  SELECT * FROM d WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), m AS (
  SELECT country, state_province, median(latitude) AS mlat, median(longitude) AS mlon FROM b
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
), x AS (
  SELECT b.id, b.latitude, b.longitude,
         (b.latitude BETWEEN -90 AND 90 AND b.longitude BETWEEN -180 AND 180) AS ok,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((radians(m.mlat) - radians(b.latitude)) / 2), 2)
           + cos(radians(b.latitude)) * cos(radians(m.mlat)) * pow(sin((radians(m.mlon) - radians(b.longitude)) / 2), 2)))) AS dist
  FROM b LEFT JOIN m ON b.country IS NOT DISTINCT FROM m.country AND b.state_province IS NOT DISTINCT FROM m.state_province
)
SELECT id, latitude, longitude, CASE WHEN ok THEN dist END AS distance_km,
       CASE WHEN NOT ok THEN 'out_of_range' ELSE 'far' END AS reason
FROM x WHERE NOT ok OR dist > 1000
"""

IMPUTE_MISSING_COORDINATES_SQL = """
WITH d AS (""" + CURRENT_LISTINGS_SQL + """), c AS (
  SELECT country, state_province, city, avg(latitude) AS clat, avg(longitude) AS clon FROM d
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT d.id,
       CASE WHEN d.latitude IS NOT NULL AND d.longitude IS NOT NULL THEN d.latitude ELSE c.clat END AS latitude,
       CASE WHEN d.latitude IS NOT NULL AND d.longitude IS NOT NULL THEN d.longitude ELSE c.clon END AS longitude,
       NOT (d.latitude IS NOT NULL AND d.longitude IS NOT NULL) AND c.clat IS NOT NULL AS imputed
FROM d LEFT JOIN c ON d.country IS NOT DISTINCT FROM c.country
  AND d.state_province IS NOT DISTINCT FROM c.state_province AND d.city IS NOT DISTINCT FROM c.city
"""

GOLD_AS_OF_SQL = """
WITH b AS (SELECT max(execution_time) AS batch FROM silver_history WHERE execution_time <= '2025-01-15 23:59:59')
SELECT b.batch, brewery_type, state_province, city, count(*) AS aggregated_breweries
FROM silver_history JOIN b ON execution_time = b.batch
GROUP BY ALL
ORDER BY aggregated_breweries DESC, brewery_type NULLS LAST, state_province NULLS LAST, city NULLS LAST
"""
