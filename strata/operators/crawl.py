"""Paged API crawls recorded as fetches: ``(fetch_id, crawl_id, url, page, status, fetched_at, body)``.

A crawl reads pages 1, 2, ... in order. A page's response is its earliest successful
(200) fetch; the crawl stops at the first page that has no successful fetch (failure),
whose body is not a JSON array (failure), that was never fetched (no end), or whose body
is ``[]``, empty or JSON null (the end).

Fetches are aggregated per (crawl, page), stops per crawl, and the stops, one row per crawl,
are joined back to the pages. No task has to hold a whole crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.records import json_value
from strata.functions.stamps import NAME_STYLE, format_stamp

_JSON_WS = r"^[ \t\n\r]+|[ \t\n\r]+\z"


def page_responses(fetches: DataFrame) -> DataFrame:
    """One row per fetched (crawl_id, page): its earliest 200 response, the parsed elements and kind.

    ``kind`` is 'array' (records to read), 'end', 'http_error' (no 200 fetch) or
    'bad_body' (a 200 body that is not a JSON array). Fetch statistics of the page ride
    along so that per-crawl totals need no second scan.
    """
    ok = F.col("status") == 200
    per_page = fetches.groupBy("crawl_id", "page").agg(
        F.min(F.when(ok, F.struct("fetched_at", "fetch_id", "body"))).alias("_r"),
        F.count("*").alias("_fetches"),
        F.count_if(~ok).alias("_failed"),
        F.min("fetched_at").alias("_first_at"),
        F.max("fetched_at").alias("_last_at"),
    )
    staged = per_page.select(
        "crawl_id", "page", "_fetches", "_failed", "_first_at", "_last_at",
        F.col("_r").isNotNull().alias("_has_ok"),
        F.col("_r.fetch_id").alias("fetch_id"),
        F.col("_r.body").alias("body"),
        json_value("_r.body").alias("_v"),
    ).withColumn("elements", F.try_variant_get("_v", "$", "array<variant>"))
    b = F.col("body")
    end = (
        b.isNull()
        | (F.regexp_replace(b, _JSON_WS, "") == "")
        | F.coalesce(F.is_variant_null("_v"), F.lit(False))
        | F.coalesce(F.size("elements") == 0, F.lit(False))
    )
    kind = (
        F.when(~F.col("_has_ok"), F.lit("http_error"))
        .when(end, F.lit("end"))
        .when(F.col("elements").isNull(), F.lit("bad_body"))
        .otherwise(F.lit("array"))
    )
    return staged.withColumn("kind", kind).drop("_v", "_has_ok")


def crawl_stops(pages: DataFrame) -> DataFrame:
    """``(crawl_id, stop_page, outcome, started_at)`` for every crawl in :func:`page_responses`.

    Page 1 and the successor of every page must be there, so each page asks for both. The
    lowest page that is asked for but missing, or that holds no records, stops its crawl. All of it
    is added up before it is shuffled, so a crawl of any length is spread over all tasks.
    """
    page, kind = F.col("page").cast("bigint"), F.lit(None).cast("string")
    asked = F.array(
        F.struct(F.lit(1).cast("bigint").alias("page"), kind.alias("kind")),
        F.when(page >= 1, F.struct((page + 1).alias("page"), kind.alias("kind"))),
        F.when(page >= 1, F.struct(page.alias("page"), F.col("kind").alias("kind"))),
    )
    found = (
        pages.select("crawl_id", "_first_at", F.explode(F.array_compact(asked)).alias("_a"))
        .groupBy("crawl_id", F.col("_a.page").alias("page"))
        .agg(F.coalesce(F.max("_a.kind"), F.lit("no_end")).alias("kind"), F.min("_first_at").alias("_first_at"))
    )
    stops = found.groupBy("crawl_id").agg(
        F.min(F.when(F.col("kind") != "array", F.struct("page", "kind"))).alias("_stop"),
        F.min("_first_at").alias("started_at"),
    )
    outcome = F.when(F.col("_stop.kind") == "end", F.lit("complete")).otherwise(F.col("_stop.kind"))
    return stops.select("crawl_id", F.col("_stop.page").alias("stop_page"), outcome.alias("outcome"), "started_at")


def _with_stops(pages: DataFrame) -> DataFrame:
    """Pages with their crawl's stop; ``_read`` marks those before it."""
    stops = crawl_stops(pages).withColumnRenamed("crawl_id", "_crawl")
    joined = pages.join(stops, F.col("crawl_id").eqNullSafe(F.col("_crawl"))).drop("_crawl")
    return joined.withColumn("_read", (F.col("page") >= 1) & (F.col("page") < F.col("stop_page")))


def crawl_end_report(fetches: DataFrame) -> DataFrame:
    """Per crawl: end page, pages read, records before the stop, fetches and outcome."""
    per = _with_stops(page_responses(fetches)).groupBy("crawl_id").agg(
        F.max("stop_page").alias("stop_page"), F.max("outcome").alias("outcome"),
        F.sum(F.when(F.col("_read"), F.size("elements")).otherwise(0)).alias("_records"),
        F.sum("_fetches").alias("fetches"), F.sum("_failed").alias("failed_fetches"),
        F.min("_first_at").alias("started_at"), F.max("_last_at").alias("finished_at"),
    )
    failed = F.col("outcome").isin("http_error", "bad_body")
    return per.select(
        "crawl_id", F.when(F.col("outcome") == "complete", F.col("stop_page")).alias("end_page"),
        (F.col("stop_page") - 1).alias("pages_read"),
        F.when(~failed, F.col("_records")).cast("bigint").alias("records"),
        F.col("fetches").cast("bigint"), F.col("failed_fetches").cast("bigint"), "outcome", "started_at", "finished_at",
    )


def snapshot_name(started_at: str) -> Column:
    """The key under which a crawl that started then is stored."""
    return F.concat(F.lit("bronze/listing_"), format_stamp(started_at, NAME_STYLE), F.lit(".json"))


def crawl_records(fetches: DataFrame) -> DataFrame:
    """Records of every complete crawl: one row per array element of the pages before the end.

    ``snapshot`` is ``bronze/listing_<yyyyMMdd_HHmmss>.json`` from the crawl's first fetch.
    """
    pages = _with_stops(page_responses(fetches)).where((F.col("outcome") == "complete") & F.col("_read"))
    elems = pages.select("crawl_id", "page", "started_at", F.posexplode("elements").alias("pos", "_e"))
    return elems.select(
        "crawl_id", "page", F.col("pos").cast("int").alias("pos"),
        F.try_variant_get("_e", "$.id", "string").alias("id"),
        F.to_json("_e").alias("record"), snapshot_name("started_at").alias("snapshot"),
    )


def retry_audit(fetches: DataFrame) -> DataFrame:
    """Per (crawl_id, page) with a failed fetch: attempts, error codes and time to success.

    The distinct error codes of a page are a handful of HTTP statuses, so they are
    gathered as a sorted set.
    """
    bad = F.col("status") != 200
    per = fetches.groupBy("crawl_id", "page").agg(
        F.count("*").alias("attempts"),
        F.array_sort(F.collect_set(F.when(bad, F.col("status")))).alias("errors"),
        F.min(F.when(bad, F.col("fetched_at"))).alias("first_error_at"),
        F.min(F.when(~bad, F.col("fetched_at"))).alias("succeeded_at"),
    ).where(F.col("first_error_at").isNotNull())
    wait = F.unix_micros("succeeded_at") - F.unix_micros("first_error_at")
    return per.select(
        "crawl_id", "page", "attempts", F.col("errors").cast("array<int>").alias("errors"),
        "first_error_at", "succeeded_at",
        F.when(wait >= 0, wait / F.lit(1e6)).cast("double").alias("wait_seconds"),
    )


def stale_pages(fetches: DataFrame) -> DataFrame:
    """Successful fetches beyond a complete crawl's end page that still hold records."""
    ends = crawl_end_report(fetches).where(F.col("end_page").isNotNull()).select("crawl_id", "end_page")
    elems = F.try_variant_get(json_value("body"), "$", "array<variant>")
    return (
        fetches.where(F.col("status") == 200)
        .join(ends, "crawl_id")
        .where(F.col("page") > F.col("end_page"))
        .select("crawl_id", "page", "fetch_id", elems.alias("_a"))
        .where(F.size("_a") > 0)
        .select(
            "crawl_id", "page", "fetch_id", F.size("_a").cast("int").alias("elements"),
            F.transform("_a", lambda e: F.try_variant_get(e, "$.id", "string")).alias("ids"),
        )
    )
