"""Streams of API page fetches: crawl ingest, crawl sessions and running status totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import crawl
from strata.session import run_dir
from strata.streaming.common import (
    committed_epochs, latest_per_key, read_epochs, read_or_empty, run_available, table_stream, write_epoch,
)

RECORDS_SCHEMA = "crawl_id bigint, page bigint, pos int, id string, record string, snapshot string"
FETCH_SCHEMA = ("fetch_id bigint, crawl_id bigint, url string, page bigint, status int, "
                "fetched_at timestamp, body string")


def ingest_page_stream(fetches: DataFrame, root: str) -> None:
    """Append each crawl's records once the crawl is complete.

    Fetches accumulate in a staging table (duplicates from a retried epoch are removed by
    ``fetch_id``). After each micro-batch, crawls that became complete and were not yet
    emitted are turned into records. A retried epoch whose output is complete writes nothing.
    """
    spark = fetches.sparkSession
    staging, out = f"{root}/staging", f"{root}/records"

    def batch(df: DataFrame, epoch: int) -> None:
        if committed_epochs(spark, out, epoch):
            return
        df.select(*[c for c in FETCH_SCHEMA_COLS]).write.mode("append").parquet(staging)
        seen = read_or_empty(spark, staging, FETCH_SCHEMA).dropDuplicates(["fetch_id"])
        touched = df.select("crawl_id").distinct()
        emitted = read_epochs(spark, out, RECORDS_SCHEMA + ", epoch int").select("crawl_id").distinct()
        pending = seen.join(touched, "crawl_id", "left_semi").join(emitted, "crawl_id", "left_anti")
        write_epoch(crawl.crawl_records(pending), out, epoch)

    run_available(fetches, f"{root}/checkpoint", batch)


FETCH_SCHEMA_COLS = ["fetch_id", "crawl_id", "url", "page", "status", "fetched_at", "body"]


def stream_page_ingest(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    root = run_dir(spark, "stream_page_ingest")
    ingest_page_stream(table_stream(spark, folder, "listing_pages", max_files_per_trigger), root)
    return read_epochs(spark, f"{root}/records", RECORDS_SCHEMA + ", epoch int").select(
        "crawl_id", "page", "pos", "id", "record", "snapshot"
    )


def crawl_sessions(fetches: DataFrame, gap: str = "10 seconds") -> DataFrame:
    """Session windows per crawl over fetch times (state kept by Spark across triggers)."""
    return fetches.groupBy("crawl_id", F.session_window("fetched_at", gap).alias("w")).agg(
        F.count("*").alias("fetches"), F.count_if(F.col("status") != 200).alias("errors")
    ).select(
        "crawl_id", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
        "fetches", "errors",
    )


def stream_crawl_sessions(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity sessions per crawl; every row counts whatever its lateness (complete mode)."""
    root = run_dir(spark, "stream_crawl_sessions")
    sessions = crawl_sessions(table_stream(spark, folder, "listing_pages", max_files_per_trigger))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df, f"{root}/sessions", epoch)

    run_available(sessions, f"{root}/checkpoint", batch, output_mode="complete")
    schema = "crawl_id bigint, session_start timestamp, session_end timestamp, fetches bigint, errors bigint, epoch int"
    allv = read_epochs(spark, f"{root}/sessions", schema)
    last = allv.select(F.max("epoch")).scalar()
    return allv.where(F.col("epoch") == last).drop("epoch")


def status_totals(fetches: DataFrame) -> DataFrame:
    """Running per-(status, crawl) counts; rolled up to per-status totals when read."""
    return fetches.groupBy("status", "crawl_id").agg(
        F.count("*").alias("fetches"), F.max("fetched_at").alias("last_at")
    )


def stream_status_running_counts(spark: SparkSession, folder: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    root = run_dir(spark, "stream_status_running_counts")
    totals = status_totals(table_stream(spark, folder, "listing_pages", max_files_per_trigger))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df, f"{root}/updates", epoch)

    run_available(totals, f"{root}/checkpoint", batch, output_mode="update")
    log = read_epochs(spark, f"{root}/updates",
                        "status int, crawl_id bigint, fetches bigint, last_at timestamp, epoch bigint")
    state = latest_per_key(log, ["status", "crawl_id"], order="epoch")
    return state.groupBy("status").agg(
        F.sum("fetches").cast("bigint").alias("fetches"), F.count("*").alias("crawls"), F.max("last_at").alias("last_at")
    )
