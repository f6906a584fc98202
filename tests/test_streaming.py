"""Streams give the batch answer whatever the micro-batch split, and resume from checkpoints."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.streaming import common, fetches, roster, snapshots
from tests.conftest import data_root
from tests.helpers import assert_same, spark_rows


@pytest.fixture(scope="module")
def split_folder(spark):
    """The sf0.01 tables, each rewritten as several part files in a shuffled order."""
    src = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="strata-split-")
    for name in ["listing_pages", "bronze_records", "silver_history", "promotion_log"]:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        df.repartition(5, F.rand(11)).write.parquet(f"{out}/{name}.parquet")
    # Roster responses arrive in request order (late rows stay within the tolerated lateness),
    # so they are appended in request-id ranges, one file after another.
    crew = spark.read.parquet(f"{src}/crew_responses.parquet")
    n = crew.count()
    for i in range(5):
        lo, hi = i * n // 5, (i + 1) * n // 5
        crew.where((F.col("request_id") >= lo) & (F.col("request_id") < hi)).coalesce(1).write.mode("append").parquet(
            f"{out}/crew_responses.parquet")
    return out


def test_page_ingest_equals_batch(spark, split_folder):
    got = spark_rows(fetches.stream_page_ingest(spark, split_folder, max_files_per_trigger=1))
    want = spark_rows(jobs.bronze_ingest_crawl(spark, split_folder).select(
        "crawl_id", "page", "pos", "id", F.to_json(F.from_json("record", "map<string,string>")).alias("record"), "snapshot"))
    norm = lambda rows: sorted((r[0], r[1], r[2], r[3], r[5]) for r in rows)
    assert norm(got) == norm(want)


def test_snapshot_dedup_equals_batch(spark, split_folder):
    got = spark_rows(snapshots.stream_snapshot_dedup(spark, split_folder, max_files_per_trigger=2))
    from strata.operators.snapshots import parse_snapshot

    raw = spark.read.parquet(f"{split_folder}/bronze_records.parquet")
    p = parse_snapshot(raw).where("valid").join(raw, ["snapshot", "pos"])
    want = spark_rows(p.groupBy("snapshot", "id").agg(F.min(F.struct("pos", "record")).alias("m")).select(
        "snapshot", "id", "m.pos", "m.record"))
    assert_same(got, want)


def test_crawl_sessions_equal_batch(spark, split_folder):
    got = spark_rows(fetches.stream_crawl_sessions(spark, split_folder, max_files_per_trigger=1))
    f = spark.read.parquet(f"{split_folder}/listing_pages.parquet")
    w = Window.partitionBy("crawl_id").orderBy("fetched_at")
    s = f.withColumn("_new", F.coalesce(
        (F.unix_micros("fetched_at") - F.unix_micros(F.lag("fetched_at").over(w))) > 10_000_000, F.lit(True)))
    s = s.withColumn("_sid", F.sum(F.col("_new").cast("int")).over(w))
    want = spark_rows(s.groupBy("crawl_id", "_sid").agg(
        F.min("fetched_at").alias("session_start"),
        (F.max("fetched_at") + F.expr("INTERVAL 10 SECONDS")).alias("session_end"),
        F.count("*").alias("fetches"), F.count_if(F.col("status") != 200).alias("errors")).drop("_sid"))
    assert_same(got, want)


def test_status_counts_equal_batch(spark, split_folder):
    got = spark_rows(fetches.stream_status_running_counts(spark, split_folder, max_files_per_trigger=1))
    f = spark.read.parquet(f"{split_folder}/listing_pages.parquet")
    want = spark_rows(f.groupBy("status").agg(F.count("*").alias("fetches"), F.count_distinct("crawl_id").alias("crawls"),
                                              F.max("fetched_at").alias("last_at")))
    assert_same(got, want)


def test_crew_hourly_equals_batch(spark, split_folder):
    got = spark_rows(roster.stream_crew_hourly(spark, split_folder, max_files_per_trigger=1))
    from strata.operators.envelopes import parse_envelope

    p = parse_envelope(spark.read.parquet(f"{split_folder}/crew_responses.parquet"))
    want = spark_rows(p.groupBy(F.window("requested_at", "1 hour").alias("w")).agg(
        F.count("*").alias("requests"), F.count_if((F.col("status") != 200) | ~F.col("ok")).alias("failures"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("list_length"))), F.lit(0)).cast("bigint").alias("people"),
    ).select("w.start", "w.end", "requests", "failures", "people"))
    assert_same(got, want)


def test_gold_refresh_equals_incremental_refresh(spark, split_folder):
    got = spark_rows(snapshots.stream_gold_refresh(spark, split_folder, max_files_per_trigger=1))
    want = spark_rows(jobs.incremental_refresh_restart(spark, split_folder))
    assert got == want


def test_page_ingest_restart_emits_nothing_twice(spark, split_folder):
    root = tempfile.mkdtemp(prefix="strata-restart-")
    part = f"{root}/in/listing_pages.parquet"
    f = spark.read.parquet(f"{split_folder}/listing_pages.parquet")
    f.where("crawl_id = 1").write.parquet(part)
    fetches.ingest_page_stream(fetches.table_stream(spark, f"{root}/in", "listing_pages"), f"{root}/out")
    f.where("crawl_id <> 1").write.mode("append").parquet(part)
    fetches.ingest_page_stream(fetches.table_stream(spark, f"{root}/in", "listing_pages"), f"{root}/out")
    out = spark.read.parquet(f"{root}/out/records")
    assert out.count() == out.select("crawl_id", "page", "pos").distinct().count()
    assert out.count() == jobs.bronze_ingest_crawl(spark, split_folder).count()


def test_a_write_cut_short_is_done_again(spark, tmp_path):
    root, rows = str(tmp_path / "out"), spark.range(3)
    rows.write.parquet(f"{root}/epoch=0/cut-short")
    (tmp_path / "out/epoch=0/cut-short/_SUCCESS").unlink()
    common.write_epoch(rows, root, 0)
    common.write_epoch(rows, root, 0)  # done already
    assert sorted(map(tuple, common.read_epochs(spark, root, "id bigint, epoch int").collect())) == [(0, 0), (1, 0), (2, 0)]
