"""Fetching from executors and paging through many APIs at once, answered without a network."""

import time

from pyspark.sql import functions as F

from strata.plans import jobs
from strata.sources import http


def answer(request):
    """Made up for the test: API n has n pages, but for those whose third page fails or is no array."""
    name, page = request.url.split("/")[-2:]
    if int(page) == 3 and name in ("down", "odd"):
        return (503, None) if name == "down" else (200, "{}")
    size = 5 if name in ("down", "odd") else int(name)
    return 200, f'[{{"id": "{name}-{page}"}}, {{"id": "%41"}}]' if int(page) <= size else " [] "


def apis(spark, names):
    rows = [(i, f"http://api.test/%20/{name}/{{page}}", f"2025-01-01 00:00:{i:02d}") for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "crawl_id bigint, url string, started_at string").withColumn("started_at", F.to_timestamp("started_at"))


def test_many_apis_are_paged_and_stored_together(spark, tmp_path):
    lake, names = jobs.Lake(str(tmp_path)), ["0", "1", "4", "down", "9", "odd"]
    stops = jobs.ingest_apis(apis(spark, names), lake, http.fetcher(answer), wave=4)
    assert {names[r.api]: (r.stop_page, r.outcome, r.error) for r in stops.collect()} == {
        "0": (1, "complete", None), "1": (2, "complete", None), "4": (5, "complete", None), "9": (10, "complete", None),
        "down": (3, "failed", "HTTP 503"), "odd": (3, "failed", None)}
    found = {(names[r.crawl_id], r.page, r.pos, r.id) for r in jobs.stored_crawls(spark, lake).collect()}
    assert found == {(n, p, i, v) for n in ("1", "4", "9") for p in range(1, int(n) + 1) for i, v in enumerate([f"{n}-{p}", "%41"])}


def test_requests_overlap_within_their_bound_and_keep_their_order(spark):
    def slow(request):
        began = time.monotonic()
        time.sleep(0.02 if request.id % 2 else 0.04)
        return 200, f"{began} {time.monotonic()}"

    rows = http.fetcher(slow, in_flight=3)(spark.range(0, 40, 1, 1)).collect()
    assert [r.id for r in rows] == list(range(40))
    spans = [tuple(map(float, r.body.split())) for r in rows]
    assert 1 < max(sum(a <= began < b for a, b in spans) for began, _ in spans) <= 3


def test_no_requests(spark):
    assert http.fetcher(answer)(spark.createDataFrame([], "url string")).collect() == []
