"""Reports over stored raw snapshots (``bronze_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import snapshots as snap
from strata.operators.batches import newest_values
from strata.schemas import RECORD_FIELDS
from strata.session import read_table


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_records")


def snapshot_parse(spark: SparkSession, folder: str) -> DataFrame:
    return snap.parse_snapshot(bronze(spark, folder), trim=False)


def quarantine_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    return snap.quarantine(bronze(spark, folder))


def snapshot_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return snap.record_counts(bronze(spark, folder))


def id_format_check(spark: SparkSession, folder: str) -> DataFrame:
    return snap.id_shapes(bronze(spark, folder))


def schema_drift_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return snap.key_drift(bronze(spark, folder))


def snapshot_diff_latest_two(spark: SparkSession, folder: str) -> DataFrame:
    """Listings added, removed or changed between the two newest snapshots."""
    raw = bronze(spark, folder)
    two = raw.join(newest_values(raw, "snapshot", 2), "snapshot")
    latest = snap.latest_per_id(snap.parse_snapshot(two, trim=True))
    fields = [f for f in RECORD_FIELDS if f != "id"]
    new = latest.where(F.col("_rank") == 1).select("id", *fields)
    old = latest.where(F.col("_rank") == 2).select("id", *fields)
    return snap.diff_versions(new, old, fields)


SNAPSHOT_RECORD_COUNTS_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(record) THEN record::JSON END AS j FROM bronze_records
), p AS (
  SELECT snapshot, coalesce(json_type(j) = 'OBJECT' AND j->>'id' IS NOT NULL, false) AS valid,
         CASE WHEN json_type(j) = 'OBJECT' THEN j->>'id' END AS id
  FROM j
)
SELECT snapshot, count(*) AS elements, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS invalid,
       count(DISTINCT CASE WHEN valid THEN id END) AS distinct_ids,
       count(*) FILTER (WHERE valid) - count(DISTINCT CASE WHEN valid THEN id END) AS repeated_ids
FROM p GROUP BY snapshot
"""

QUARANTINE_MALFORMED_RECORDS_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(record) THEN record::JSON END AS j FROM bronze_records
)
SELECT snapshot, pos,
       CASE WHEN j IS NULL THEN 'not_json'
            WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
            ELSE 'missing_id' END AS reason,
       record
FROM j
WHERE NOT coalesce(json_type(j) = 'OBJECT' AND j->>'id' IS NOT NULL, false)
"""

ID_FORMAT_CHECK_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(record) THEN record::JSON END AS j FROM bronze_records
), v AS (
  SELECT snapshot, j->>'id' AS id FROM j WHERE json_type(j) = 'OBJECT' AND j->>'id' IS NOT NULL
)
SELECT snapshot, count(*) AS ids,
       count(*) FILTER (WHERE NOT regexp_full_match(id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed,
       count(*) FILTER (WHERE id <> regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS padded
FROM v GROUP BY snapshot
"""

SNAPSHOT_PARSE_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(record) THEN record::JSON END AS j FROM bronze_records
), p AS (
  SELECT snapshot, pos, coalesce(json_type(j) = 'OBJECT' AND j->>'id' IS NOT NULL, false) AS valid, j FROM j
)
SELECT snapshot, pos, valid,
       CASE WHEN valid THEN j->>'id' END AS id,
       CASE WHEN valid THEN j->>'name' END AS name,
       CASE WHEN valid THEN j->>'brewery_type' END AS brewery_type,
       CASE WHEN valid THEN j->>'address_1' END AS address_1,
       CASE WHEN valid THEN j->>'address_2' END AS address_2,
       CASE WHEN valid THEN j->>'address_3' END AS address_3,
       CASE WHEN valid THEN j->>'city' END AS city,
       CASE WHEN valid THEN j->>'state_province' END AS state_province,
       CASE WHEN valid THEN j->>'postal_code' END AS postal_code,
       CASE WHEN valid THEN j->>'country' END AS country,
       CASE WHEN valid THEN TRY_CAST(j->>'longitude' AS DOUBLE) END AS longitude,
       CASE WHEN valid THEN TRY_CAST(j->>'latitude' AS DOUBLE) END AS latitude,
       CASE WHEN valid THEN j->>'phone' END AS phone,
       CASE WHEN valid THEN j->>'website_url' END AS website_url,
       CASE WHEN valid THEN j->>'state' END AS state,
       CASE WHEN valid THEN j->>'street' END AS street
FROM p
"""

_EXPECTED_FIELDS = ", ".join(f"('{f}')" for f in RECORD_FIELDS)

SCHEMA_DRIFT_BY_SNAPSHOT_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(record) THEN record::JSON END AS j FROM bronze_records
), v AS (
  SELECT snapshot, j FROM j WHERE coalesce(json_type(j) = 'OBJECT' AND j->>'id' IS NOT NULL, false)
), k AS (
  SELECT snapshot, j, unnest(json_keys(j)) AS field FROM v
), seen AS (
  SELECT snapshot, field, count(*) AS present,
         count(*) FILTER (WHERE json_type(json_extract(j, field)) = 'NULL') AS null_values
  FROM k GROUP BY ALL
), expected AS (
  SELECT DISTINCT v.snapshot, f.field FROM v, (VALUES """ + _EXPECTED_FIELDS + """) f(field)
)
SELECT coalesce(s.snapshot, e.snapshot) AS snapshot, coalesce(s.field, e.field) AS field,
       coalesce(s.present, 0) AS present, coalesce(s.null_values, 0) AS null_values,
       coalesce(s.field, e.field) IN (SELECT field FROM (VALUES """ + _EXPECTED_FIELDS + """) g(field)) AS expected
FROM seen s FULL JOIN expected e ON s.snapshot = e.snapshot AND s.field = e.field
"""
