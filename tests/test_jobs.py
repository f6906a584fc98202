"""Lake jobs: reruns replace batches, restarts resume, publishing replaces gold."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators import snapshots as snap
from strata.plans import jobs
from strata.plans.current import GOLD_PUBLISH_COUNTS_SQL
from strata.session import read_table
from strata.sources import lake as store
from tests.conftest import data_root
from tests.helpers import assert_same, duck, duck_rows, spark_rows


def _f(name):
    return os.path.join(data_root(), name)


def _lake():
    return jobs.Lake(tempfile.mkdtemp(prefix="strata-lake-"))


def test_rerun_of_a_stamp_replaces_the_batch(spark):
    folder = _f("sf0.01")
    lake = _lake()
    raw = snap.newest_snapshot(read_table(spark, folder, "bronze_records"))
    jobs.promote_snapshots(raw, lake)
    once = sorted(spark_rows(jobs.silver_history(spark, lake, None)))
    jobs.promote_snapshots(raw, lake)
    twice = sorted(spark_rows(jobs.silver_history(spark, lake, None)))
    assert once == twice
    assert len(store.SilverHistory(spark, lake.silver).committed()) == 1


def test_rerun_with_a_country_fewer_drops_that_partition(spark):
    folder = _f("sf0.01")
    rows = jobs.history_rerun_replace(spark, folder).collect()
    base = read_table(spark, folder, "silver_history")
    before = {(r[0], r[1]): r[2] for r in base.groupBy("execution_time", "country").count().collect()}
    got = {(r.execution_time, r.country): r.rows for r in rows}
    newest = max(k for k, _ in got if k is not None)
    assert {k: v for k, v in got.items() if k[0] != newest} == before
    promoted = snap.promote(snap.newest_snapshot(read_table(spark, folder, "bronze_records")))
    counts = {r.country: r["count"] for r in promoted.groupBy("country").count().collect()}
    top = sorted((c for c in counts if c is not None), key=lambda c: (-counts[c], c))[0]
    assert {k[1]: v for k, v in got.items() if k[0] == newest} == {c: n for c, n in counts.items() if c != top}


def test_promotion_fails_without_writing_when_nothing_is_valid(spark):
    lake = _lake()
    # made-up snapshot whose elements are all broken
    raw = spark.createDataFrame([("bronze/listing_20250301_000000.json", 0, '{"id": "x'),
                                 ("bronze/listing_20250301_000000.json", 1, "{}")], "snapshot string, pos bigint, record string")
    with pytest.raises(ValueError):
        jobs.promote_snapshots(raw, lake)
    assert not os.path.exists(lake.silver)


def test_medallion_run_equals_gold_sql_over_history_plus_batch(spark):
    folder = _f("sf0.01")
    got = spark_rows(jobs.medallion_daily_run(spark, folder))
    newest = snap.promote(snap.newest_snapshot(read_table(spark, folder, "bronze_records")))
    tmp = tempfile.mkdtemp(prefix="strata-medallion-")
    base = read_table(spark, folder, "silver_history")
    base.unionByName(newest.select(*base.columns)).write.parquet(f"{tmp}/silver_history.parquet")
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW silver_history AS SELECT * FROM read_parquet('{tmp}/silver_history.parquet/*.parquet')")
    assert_same(got, duck_rows(con, GOLD_PUBLISH_COUNTS_SQL), ordered=True)


def test_run_medallion_from_fetches(spark):
    folder = _f("sf0.01")
    lake = _lake()
    base = read_table(spark, folder, "silver_history")
    gold = spark_rows(jobs.run_medallion(read_table(spark, folder, "listing_pages"), lake, base))
    stored = store.read_snapshots(spark, lake.bronze)
    newest = snap.promote(store.latest_snapshot(stored))
    tmp = tempfile.mkdtemp(prefix="strata-r1-")
    base.unionByName(newest.select(*base.columns)).write.parquet(f"{tmp}/silver_history.parquet")
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW silver_history AS SELECT * FROM read_parquet('{tmp}/silver_history.parquet/*.parquet')")
    assert_same(gold, duck_rows(con, GOLD_PUBLISH_COUNTS_SQL), ordered=True)


def test_incremental_refresh_resumes_without_duplicates(spark):
    folder = _f("sf0.01")
    raw = read_table(spark, folder, "bronze_records")
    log = read_table(spark, folder, "promotion_log")
    base = read_table(spark, folder, "silver_history")
    lake = _lake()
    names = sorted(r[0] for r in raw.select("snapshot").distinct().collect())
    # a first run that stopped after three snapshots
    first = raw.where(F.col("snapshot").isin(names[:3]))
    jobs.refresh_incremental(first, log, lake, base, chunk=2)
    gold = spark_rows(jobs.refresh_incremental(raw, log, lake, base, chunk=4))
    h = jobs.silver_history(spark, lake, base)
    per_batch = {r[0]: r[1] for r in h.groupBy("execution_time").count().collect()}
    promoted = snap.promote(raw)
    want = {r[0]: r[1] for r in promoted.groupBy("execution_time").count().collect()}
    for s, n in want.items():
        assert per_batch[s] == n
    again = spark_rows(jobs.refresh_incremental(raw, log, lake, base))
    assert again == gold
    assert spark_rows(jobs.incremental_refresh_restart(spark, folder)) == gold


def test_publishing_twice_keeps_only_the_second(spark):
    lake = _lake()
    # made-up aggregates with tied counts and null keys
    a = spark.createDataFrame([("x", "s", "c", 5)], "brewery_type string, state_province string, city string, aggregated_breweries bigint")
    b = spark.createDataFrame([("y", None, "c", 2), ("x", "s", "c", 2), ("a", "s", None, 3)],
                              "brewery_type string, state_province string, city string, aggregated_breweries bigint")
    from strata.operators.aggregates import count_order

    store.replace_table(a, "t_publish_twice", lake.gold_table("t"))
    store.replace_table(b, "t_publish_twice", lake.gold_table("t"))
    assert sorted(spark_rows(spark.table("t_publish_twice"))) == sorted(spark_rows(b))
    store.export_parquet(a, lake.gold_export("t"), count_order())
    store.export_parquet(b.repartition(3), lake.gold_export("t"), count_order())
    path = store.current_version(spark, lake.gold_export("t"))
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1
    assert spark_rows(store.read_published(spark, lake.gold_export("t"))) == [
        ("a", "s", None, 3), ("x", "s", "c", 2), ("y", None, "c", 2)]


def test_compaction_keeps_every_row(spark):
    folder = _f("odd")
    got = sorted(spark_rows(jobs.history_compaction(spark, folder)), key=repr)
    want = sorted(spark_rows(read_table(spark, folder, "silver_history")), key=repr)
    assert got == want


def test_export_json_round_trips(spark):
    import json

    folder = _f("odd")
    got = jobs.export_current_json(spark, folder).collect()
    from strata.plans.current import current_rows

    want = sorted(tuple(r) for r in current_rows(spark, folder).collect())
    cols = current_rows(spark, folder).columns
    back = sorted(tuple(json.loads(r.json)[c] for c in cols) for r in got)
    assert back == want
    assert all(len(json.loads(r.json)) == len(cols) for r in got)


def test_bucket_listing_not_found(spark):
    from strata.plans import bucket

    tmp = tempfile.mkdtemp(prefix="strata-bucket-")
    # made-up bucket listing without any qualifying snapshot key
    rows = [("silver/country=A/part-0.parquet", 10, "2025-01-01 00:00:00", "e1"),
            ("bronze/listing_20250101_000000.JSON", 5, "2025-01-01 00:00:00", "e2")]
    spark.createDataFrame(rows, "key string, size bigint, last_modified string, etag string").withColumn(
        "last_modified", F.to_timestamp("last_modified")).write.parquet(f"{tmp}/lake_objects.parquet")
    assert bucket.latest_snapshot_key(spark, tmp).count() == 0
    with pytest.raises(FileNotFoundError):
        bucket.require_latest_snapshot_key(spark, tmp)


def test_country_export_files_are_sorted(spark):
    import glob

    import pandas as pd

    folder = _f("sf0.01")
    df = jobs.gold_export_by_country(spark, folder)
    assert df.count() > 0
    from strata.session import shared_dir

    root = glob.glob(os.path.join(shared_dir(spark).replace("file:", ""), "strata", "gold_export_by_country", "*"))
    newest = max(root, key=os.path.getmtime)
    parts = glob.glob(f"{newest}/gold/warehouse/aggregated_breweries_by_country/v=*/country=*/*.parquet")
    assert parts
    for part in parts:
        counts = pd.read_parquet(part)["aggregated_breweries"].tolist()
        assert counts == sorted(counts, reverse=True)


def test_refresh_logs_snapshots_without_valid_elements_as_failed(spark):
    lake = _lake()
    # made-up snapshots: one fine, one whose only element is broken
    raw = spark.createDataFrame([
        ("bronze/listing_20250301_000000.json", 0, '{"id": "a", "name": "A", "brewery_type": "micro"}'),
        ("bronze/listing_20250302_000000.json", 0, '{"name": "no id"}'),
    ], "snapshot string, pos bigint, record string")
    log = spark.createDataFrame([], "snapshot string, execution_time string, finished_at string, state string")
    gold = jobs.refresh_incremental(raw, log, lake, None, chunk=1).collect()
    assert [tuple(r) for r in gold] == [("micro", None, None, 1)]
    states = {r.snapshot: r.state for r in jobs.read_promotion_log(spark, lake).collect()}
    assert states == {"bronze/listing_20250301_000000.json": "succeeded", "bronze/listing_20250302_000000.json": "failed"}
