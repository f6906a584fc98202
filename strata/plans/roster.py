"""Reports over roster API responses (``crew_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import utc_date
from strata.operators import envelopes as env
from strata.session import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crew_responses")


def parsed_responses(spark: SparkSession, folder: str) -> DataFrame:
    return env.parse_envelope(responses(spark, folder))


def crew_envelope_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_responses(spark, folder).select(
        "request_id", "status", "ok", "reason", "reported_number", "list_length"
    )


def crew_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed_responses(spark, folder).where("ok")
    return p.where(
        F.col("reported_number").isNull() | (F.col("reported_number") != F.col("list_length"))
    ).select("request_id", "requested_at", "raw_number", "list_length")


def crew_fallback_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed_responses(spark, folder)
    http = F.col("status") != 200
    g = p.groupBy(utc_date("requested_at").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_if(http).alias("http_failures"),
        F.count_if(~http & ~F.col("ok")).alias("parse_failures"),
    )
    return g.withColumn(
        "fallback_share", ((F.col("http_failures") + F.col("parse_failures")) / F.col("requests")).cast("double")
    )


def crew_people_latest(spark: SparkSession, folder: str) -> DataFrame:
    p = parsed_responses(spark, folder).where(F.col("ok") & (F.col("list_length") > 0))
    newest = p.select(F.max(F.struct("requested_at", "request_id")).alias("m")).select("m.request_id").scalar()
    return env.roster_elements(p.where(F.col("request_id") == newest)).select(
        "pos", "craft", "name", "request_id", "requested_at"
    )


def _named_elements(spark: SparkSession, folder: str) -> DataFrame:
    els = env.roster_elements(parsed_responses(spark, folder))
    return els.where(F.col("name").isNotNull()).withColumn("person", env.person_key("name"))


def crew_by_craft_daily(spark: SparkSession, folder: str) -> DataFrame:
    els = _named_elements(spark, folder).where(F.col("craft").isNotNull())
    return els.groupBy(utc_date("requested_at").alias("day"), "craft").agg(
        F.count_distinct("person").alias("people"), F.count_distinct("request_id").alias("responses")
    )


def crew_membership_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: first and last response listing them, responses, and the crafts they were on.

    Crafts per person are few (a person serves on a handful of crafts), so they are
    gathered as a sorted set.
    """
    els = _named_elements(spark, folder)
    return els.groupBy(F.col("person").alias("name")).agg(
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
        F.count_distinct("request_id").alias("responses"),
        F.array_sort(F.collect_set("craft")).alias("crafts"),
    )


def approx_distinct_crew_per_craft(spark: SparkSession, folder: str) -> DataFrame:
    els = _named_elements(spark, folder).where(F.col("craft").isNotNull())
    return els.groupBy("craft").agg(F.approx_count_distinct("person", 0.02).alias("approx_people"))


def roster_messages(parsed: DataFrame) -> DataFrame:
    """One message per listed person; failed envelopes replaced by the fallback roster."""
    filled = env.with_fallback(parsed)
    rows = env.explode_records(filled.select("request_id", "reported_number", "used_fallback", "roster"), "roster")
    return env.format_message(rows).select(
        "request_id", "pos", "craft", "name", "reported_number", "used_fallback", "message"
    )


def crew_roster_messages(spark: SparkSession, folder: str) -> DataFrame:
    return roster_messages(parsed_responses(spark, folder))


def roster_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of each roster endpoint, with start, end and causes."""
    return env.outages(parsed_responses(spark, folder))


CREW_FALLBACK_RATE_DAILY_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM crew_responses
), p AS (
  SELECT requested_at, status,
         status = 200 AND json_type(j) = 'OBJECT'
           AND json_exists(j, '$.number') AND json_exists(j, '$.people')
           AND json_type(j, '$.people') IN ('ARRAY', 'NULL') AS ok
  FROM j
)
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status <> 200) AS http_failures,
       count(*) FILTER (WHERE status = 200 AND NOT coalesce(ok, false)) AS parse_failures,
       (count(*) FILTER (WHERE NOT coalesce(ok, false)))::DOUBLE / count(*) AS fallback_share
FROM p GROUP BY 1
"""

CREW_ENVELOPE_PARSE_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM crew_responses
), r AS (
  SELECT *, CASE WHEN status <> 200 THEN 'http_status'
                 WHEN j IS NULL THEN 'bad_json'
                 WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                 WHEN NOT json_exists(j, '$.number') THEN 'missing_number'
                 WHEN NOT json_exists(j, '$.people') THEN 'missing_people'
                 WHEN json_type(j, '$.people') NOT IN ('ARRAY', 'NULL') THEN 'people_not_array' END AS reason
  FROM j
)
SELECT request_id, status, reason IS NULL AS ok, reason,
       CASE WHEN reason IS NULL AND json_type(j, '$.number') IN ('UBIGINT', 'BIGINT')
            THEN (j->>'number')::BIGINT END AS reported_number,
       CASE WHEN reason IS NULL THEN json_array_length(j, '$.people')::INT END AS list_length
FROM r
"""

ROSTER_OUTAGES_SQL = "WITH parsed AS (" + CREW_ENVELOPE_PARSE_SQL + """), marked AS (
  SELECT request_id, url, requested_at, reason,
         count(*) FILTER (WHERE ok) OVER (PARTITION BY url ORDER BY requested_at, request_id) AS run,
         min(CASE WHEN ok THEN requested_at END) OVER (
           PARTITION BY url ORDER BY requested_at, request_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
  FROM parsed JOIN crew_responses USING (request_id)
)
SELECT arg_min(request_id, (requested_at, request_id)) AS first_request, url, min(requested_at) AS started_at,
       min(ended_at) AS ended_at, count(*) AS failures, list_sort(list_distinct(list(reason))) AS reasons
FROM marked WHERE reason IS NOT NULL GROUP BY url, run
"""

CREW_COUNT_MISMATCH_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM crew_responses
), ok AS (
  SELECT request_id, requested_at, (j->'number')::VARCHAR AS raw_number,
         CASE WHEN json_type(j, '$.number') IN ('UBIGINT', 'BIGINT') THEN (j->>'number')::BIGINT END AS n,
         json_array_length(j, '$.people')::INT AS list_length
  FROM j
  WHERE status = 200 AND json_type(j) = 'OBJECT' AND json_exists(j, '$.number')
    AND json_exists(j, '$.people') AND json_type(j, '$.people') IN ('ARRAY', 'NULL')
)
SELECT request_id, requested_at, raw_number, list_length FROM ok WHERE n IS NULL OR n <> list_length
"""

# Elements of successful responses, one row per listed person, with the 0-based position.
ROSTER_ELEMENTS_SQL = """
WITH j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM crew_responses
), ok AS (
  SELECT request_id, requested_at, j FROM j
  WHERE status = 200 AND json_type(j) = 'OBJECT' AND json_exists(j, '$.number')
    AND json_exists(j, '$.people') AND json_type(j, '$.people') IN ('ARRAY', 'NULL')
), e AS (
  SELECT request_id, requested_at, json_array_length(j, '$.people')::INT AS list_length, i::INT AS pos,
         (j->'people'->(i::INT))->>'craft' AS craft, (j->'people'->(i::INT))->>'name' AS name
  FROM ok, range(coalesce(json_array_length(j, '$.people'), 0)::BIGINT) t(i)
)
"""

CREW_BY_CRAFT_DAILY_SQL = ROSTER_ELEMENTS_SQL + """
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, craft,
       count(DISTINCT regexp_replace(name, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g')) AS people,
       count(DISTINCT request_id) AS responses
FROM e WHERE name IS NOT NULL AND craft IS NOT NULL GROUP BY ALL
"""

CREW_MEMBERSHIP_INTERVALS_SQL = ROSTER_ELEMENTS_SQL + """
SELECT regexp_replace(name, '^[\\t-\\r\\x{85}\\p{Z}]+|[\\t-\\r\\x{85}\\p{Z}]+$', '', 'g') AS name,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen, count(DISTINCT request_id) AS responses,
       list_sort(list_distinct(list(craft))) AS crafts
FROM e WHERE name IS NOT NULL GROUP BY 1
"""

CREW_PEOPLE_LATEST_SQL = ROSTER_ELEMENTS_SQL + """
, newest AS (
  SELECT request_id FROM e WHERE list_length > 0
  ORDER BY requested_at DESC, request_id DESC LIMIT 1
)
SELECT pos, craft, name, request_id, requested_at FROM e WHERE request_id = (SELECT request_id FROM newest)
"""

# The fallback roster as SQL rows, from the same constant the Spark job uses.
_FALLBACK_VALUES = ", ".join(
    f"({i}, '{c}', '{n}')" for i, (c, n) in enumerate(env.FALLBACK_PEOPLE)
)

CREW_ROSTER_MESSAGES_SQL = ROSTER_ELEMENTS_SQL + """
, r AS (
  SELECT request_id, status, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM crew_responses
), flag AS (
  SELECT request_id, j,
         status = 200 AND coalesce(json_type(j) = 'OBJECT' AND json_exists(j, '$.number')
           AND json_exists(j, '$.people') AND json_type(j, '$.people') IN ('ARRAY', 'NULL'), false) AS ok
  FROM r
), fallback(pos, craft, name) AS (VALUES """ + _FALLBACK_VALUES + """)
SELECT e.request_id, e.pos, e.craft, e.name,
       CASE WHEN json_type(f.j, '$.number') IN ('UBIGINT', 'BIGINT') THEN (f.j->>'number')::BIGINT END AS reported_number,
       false AS used_fallback,
       CASE WHEN e.name IS NOT NULL AND e.craft IS NOT NULL
            THEN e.name || ' is currently in space flying on the ' || e.craft || '! Hello! :)' END AS message
FROM e JOIN flag f USING (request_id)
UNION ALL
SELECT f.request_id, b.pos::INT, b.craft, b.name, """ + str(env.FALLBACK_NUMBER) + """::BIGINT, true,
       b.name || ' is currently in space flying on the ' || b.craft || '! Hello! :)'
FROM flag f, fallback b WHERE NOT f.ok
"""
