"""Reruns, late parts, failing pages and text after a JSON value."""

import io
import urllib.error

import pytest
from pyspark.sql import functions as F

from strata.functions.records import json_value
from strata.operators import matching, quality
from strata.plans import jobs
from strata.sources import http
from strata.sources import lake as store
from strata.streaming.snapshots import stream_gold_refresh

# Made up for the tests: listings as an API would serve them.
LISTING = '{"id": "%s", "name": "n", "brewery_type": "micro", "city": "c", "state_province": "s", "country": "x"}'


def snapshots(spark, rows):
    return spark.createDataFrame([(f"bronze/listing_{s}.json", p, LISTING % i) for s, p, i in rows], "snapshot string, pos bigint, record string")


def test_a_long_chain_is_one_cluster(spark):
    links = spark.range(300).select(F.explode(F.array("id", F.col("id") + 1)).alias("attr"), F.format_string("%04d", "id").alias("id"))
    found = matching.linked_clusters(links, links.select("id").union(spark.sql("SELECT 'alone'"))).collect()
    assert {r.cluster_id for r in found} == {"0000", "alone"} and len(found) == 301


def test_text_after_a_json_value_is_refused(spark):
    texts = ['{"a": 1}', ' [1, 2] ', "null", "3", '{"a": 1} junk', '{"a": 1}] junk', '{"a": 1}, {"b": 2}', '{"a": 1', "", None,
             '{"a": 1},0] junk', '{"a": 1},1] junk']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r.i for r in rows.where(json_value("t").isNotNull()).collect()} == {0, 1, 2, 3}


def test_an_id_that_ends_in_a_newline_is_malformed(spark):
    good = "01234567-89ab-cdef-0123-456789abcdef"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "id string")
    assert [r[0] for r in rows.select(quality.is_uuid(F.col("id"))).collect()] == [True, False]


def test_an_older_snapshot_reapplied_changes_nothing(spark):
    raw = snapshots(spark, [("20250131_000000", 0, "a"), ("20250131_000000", 1, "b"), ("20250201_000000", 0, "b"), ("20250201_000000", 1, "c")])
    start = jobs.merge_directory(spark.createDataFrame([], merged_schema(spark, raw)), raw).checkpoint()
    again = jobs.merge_directory(start, raw.where("snapshot LIKE '%20250131%'"))
    assert sorted(map(str, again.collect())) == sorted(map(str, start.collect()))
    assert {r.id: r.is_deleted for r in again.collect()} == {"a": True, "b": False, "c": False}


def merged_schema(spark, raw):
    kinds = {"longitude": "double", "latitude": "double"}
    return ", ".join(f"{c} {kinds.get(c, 'string')}" for c in ["id", *jobs.DIRECTORY_FIELDS, "first_seen", "last_seen"])


def test_crawls_of_one_second_keep_their_own_records(spark, tmp_path):
    rows = [(f, c, p, 200, "2025-02-10 00:00:00", b) for f, (c, p, b) in enumerate(
        [(1, 1, "[" + LISTING % "a" + "]"), (1, 2, "[]"), (2, 1, "[" + LISTING % "b" + "]"), (2, 2, "[]")])]
    fetches = spark.createDataFrame(rows, "fetch_id bigint, crawl_id bigint, page bigint, status int, fetched_at string, body string")
    fetches = fetches.withColumn("fetched_at", F.to_timestamp("fetched_at")).withColumn("url", F.lit("u"))
    fetches.write.parquet(str(tmp_path / "listing_pages.parquet"))
    got = jobs.bronze_ingest_crawl(spark, str(tmp_path)).collect()
    assert sorted((r.crawl_id, r.page, r.pos, r.id) for r in got) == [(1, 1, 0, "a"), (2, 1, 0, "b")]


def test_a_snapshot_that_arrives_in_parts_is_promoted_whole(spark, tmp_path):
    history = spark.createDataFrame([], store.SILVER_SCHEMA)
    history.write.parquet(str(tmp_path / "silver_history.parquet"))
    spark.createDataFrame([], "snapshot string, state string").write.parquet(str(tmp_path / "promotion_log.parquet"))
    parts = str(tmp_path / "bronze_records.parquet")
    snapshots(spark, [("20250131_000000", 0, "a")]).coalesce(1).write.parquet(parts)
    snapshots(spark, [("20250131_000000", 1, "b"), ("20250131_000000", 2, "c")]).coalesce(1).write.mode("append").parquet(parts)
    gold = stream_gold_refresh(spark, str(tmp_path), max_files_per_trigger=1).collect()
    assert [r.aggregated_breweries for r in gold] == [3]


def answer(request, timeout):
    """Stands in for a server: pages 1 to 3 hold records, page 4 is empty, other addresses fail."""
    page = request.full_url.rsplit("=", 1)[-1]
    if page == "slow":
        raise TimeoutError("timed out")
    if not page.isdigit():
        raise urllib.error.HTTPError(request.full_url, 503, "down", {}, io.BytesIO(b"later"))
    body = io.BytesIO(b"[" + b'{"id": "%s"}' % page.encode() + b"]" if int(page) < 4 else b"[]")
    body.status = 200
    return body


def test_fetches_report_answers_and_failures_as_rows(spark):
    urls = spark.createDataFrame([(f"http://api.test/?page={p}",) for p in ("1", "x", "slow")], "url string")
    got = {r.url[-1]: (r.status, r.body, r.error) for r in http.http_fetcher(open_url=answer)(urls).collect()}
    assert got == {"1": (200, '[{"id": "1"}]', None), "x": (503, "later", "HTTP 503"), "w": (None, None, "TimeoutError: timed out")}


def test_paging_stops_at_the_end_or_the_first_failure(spark, tmp_path):
    pages = http.read_paged_api(spark, "http://api.test/?per={per_page}&page={page}".replace("per={per_page}&", ""), str(tmp_path / "a"),
                                http.http_fetcher(open_url=answer), wave=3)
    assert [r.id for r in http.concat_pages(pages).orderBy("page").select(F.get_json_object("record", "$.id").alias("id")).collect()] == ["1", "2", "3"]
    with pytest.raises(http.PagingError, match="page 1 failed"):
        http.read_paged_api(spark, "http://api.test/?page=x{page}", str(tmp_path / "b"), http.http_fetcher(open_url=answer), wave=3)
    assert len([p for p in (tmp_path / "b").iterdir()]) == 1


def test_what_a_stopped_write_leaves_is_never_part_of_a_snapshot(spark, tmp_path):
    root, raw = str(tmp_path), snapshots(spark, [("20250131_000000", p, i) for p, i in enumerate("abcde")])
    raw.limit(1).withColumn("snapshot", F.lit("listing_20250131_000000.json")).write.partitionBy("snapshot").json(f"{root}/run=0")
    store.write_snapshots(raw, root)
    store.write_snapshots(raw.limit(2), root)  # stored already
    assert sorted(r.pos for r in store.read_snapshots(spark, root).collect()) == [0, 1, 2, 3, 4]
    store.write_snapshots(raw.limit(2), root, replace=True)
    assert store.read_snapshots(spark, root).count() == 2


def test_gold_stays_behind_no_batch_after_a_stop(spark, tmp_path, monkeypatch):
    lake, log = jobs.Lake(str(tmp_path)), spark.createDataFrame([], "snapshot string, state string")
    old = snapshots(spark, [("20250131_000000", 0, "a")])
    jobs.refresh_incremental(old, log, lake, None)
    both = old.unionByName(snapshots(spark, [("20250201_000000", 0, "b"), ("20250201_000000", 1, "c")]))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "publish_gold", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.refresh_incremental(both, log, lake, None)
    assert [r.aggregated_breweries for r in jobs.refresh_incremental(both, log, lake, None).collect()] == [2]
