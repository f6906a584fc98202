"""Reports over recorded API page fetches (``listing_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import BATCH_STYLE, NAME_STYLE, format_stamp
from strata.operators import crawl
from strata.session import read_table


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages")


def crawl_end_detection(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.crawl_end_report(pages(spark, folder))


def page_retry_audit(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.retry_audit(pages(spark, folder))


def stale_pages_after_end(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.stale_pages(pages(spark, folder))


def stamp_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Each crawl's start time as a snapshot-name stamp and as a batch stamp (UTC)."""
    starts = pages(spark, folder).groupBy("crawl_id").agg(F.min("fetched_at").alias("started_at"))
    return starts.select(
        "crawl_id", "started_at",
        format_stamp("started_at", NAME_STYLE).alias("name_stamp"),
        format_stamp("started_at", BATCH_STYLE).alias("batch_stamp"),
    )


def crawl_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every complete crawl, as the bronze job stores them."""
    return crawl.crawl_records(pages(spark, folder))


STAMP_FORMATS_SQL = """
SELECT crawl_id, min(fetched_at) AS started_at,
       strftime(min(fetched_at) AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS name_stamp,
       strftime(min(fetched_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS batch_stamp
FROM listing_pages GROUP BY crawl_id
"""

PAGE_RETRY_AUDIT_SQL = """
WITH g AS (
  SELECT crawl_id, page, count(*) AS attempts,
         list_sort(list_distinct(list(status) FILTER (WHERE status <> 200)))::INT[] AS errors,
         min(fetched_at) FILTER (WHERE status <> 200) AS first_error_at,
         min(fetched_at) FILTER (WHERE status = 200) AS succeeded_at
  FROM listing_pages GROUP BY crawl_id, page
)
SELECT *, CASE WHEN succeeded_at >= first_error_at
               THEN (epoch_us(succeeded_at) - epoch_us(first_error_at)) / 1e6 END AS wait_seconds
FROM g WHERE first_error_at IS NOT NULL
"""


def crawl_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Listings served more than once within one complete crawl, with the pages holding them.

    Repeats inside a crawl point at a source that shifted while it was paged. Copies of
    one id are few, so their page numbers are gathered as a sorted set.
    """
    recs = crawl.crawl_records(pages(spark, folder)).where(F.col("id").isNotNull())
    return recs.groupBy("crawl_id", "id").agg(
        F.count("*").alias("copies"), F.array_sort(F.collect_set("page")).alias("pages")
    ).where(F.col("copies") > 1)


def crawl_snapshot_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Ids present in only one of: the newest complete crawl, the newest stored snapshot.

    Ids are compared after trimming U+0020; elements without an id are ignored.
    """
    from strata.operators import snapshots as snap
    from strata.operators.batches import newest_values

    recs = crawl.crawl_records(pages(spark, folder))
    newest_crawl = recs.join(newest_values(recs, "snapshot", 1), "snapshot")
    crawl_ids = newest_crawl.select(F.trim("id").alias("id")).where(F.col("id").isNotNull()).distinct()
    raw = read_table(spark, folder, "bronze_records")
    stored = snap.parse_snapshot(snap.newest_snapshot(raw)).where("valid")
    snap_ids = stored.select(F.trim("id").alias("id")).distinct()
    both = crawl_ids.withColumn("_c", F.lit(True)).join(snap_ids.withColumn("_s", F.lit(True)), "id", "full_outer")
    return both.where(F.col("_c").isNull() | F.col("_s").isNull()).select(
        "id", F.when(F.col("_s").isNull(), F.lit("crawl_only")).otherwise(F.lit("snapshot_only")).alias("side")
    )
