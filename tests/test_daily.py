"""The run from API pages to gold: what it leaves in every layer, and how it goes on after a stop."""

import pytest
from pyspark.sql import functions as F

from strata.operators import crawl
from strata.operators import snapshots as snap
from strata.plans import daily, jobs
from strata.session import read_table
from strata.sources import lake as store
from tests.helpers import spark_rows

# Made up for the tests: listings as an API would serve them.
LISTING = '{"id": "%s", "name": "n", "brewery_type": "micro", "city": "%s", "state_province": "s", "country": "x"}'


def pages(spark, crawls):
    """Fetches of ``{crawl_id: (second, [body, ...])}``; a body None is a failed fetch."""
    rows = [(c * 100 + i, c, "u", i + 1, 500 if body is None else 200, f"2025-02-10 00:00:{second:02d}", body)
            for c, (second, bodies) in crawls.items() for i, body in enumerate(bodies)]
    fetches = spark.createDataFrame(rows, "fetch_id bigint, crawl_id bigint, url string, page bigint, status int, fetched_at string, body string")
    return fetches.withColumn("fetched_at", F.to_timestamp("fetched_at"))


def page(*cities):
    return "[" + ",".join(LISTING % (i, city) for i, city in enumerate(cities)) + "]"


def counts(gold):
    return {r.city: r.aggregated_breweries for r in gold.collect()}


def test_gold_equals_that_of_the_history_with_all_promoted_crawls(spark, sf001):
    base, fetches = (read_table(spark, sf001, name) for name in ("silver_history", "listing_pages"))
    promoted = snap.promote(crawl.crawl_records(fetches).select("snapshot", "pos", "record")).select(*base.columns)
    expected = jobs.publish_gold(base.unionByName(promoted), jobs.new_lake(spark, "expected-gold"))
    assert spark_rows(daily.api_to_gold_daily_runs(spark, sf001)) == spark_rows(expected)


def test_each_kind_of_crawl_leaves_what_it_should(spark, tmp_path):
    lake = jobs.Lake(str(tmp_path))
    gold = daily.run_crawls(pages(spark, {
        1: (1, [page("a", "a", "b"), "[]"]), 2: (2, [page("c"), None]),  # complete; failed
        3: (3, ["[]"]), 4: (4, ['[{"name": "no id"}]', "[]"]),  # empty; nothing valid
    }), lake)
    assert counts(gold) == {"a": 2, "b": 1}
    stored = {r.snapshot[-10:-5]: r.rows for r in store.committed_snapshots(spark, lake.bronze).collect()}
    assert stored == {"00001": 3, "00003": 0, "00004": 1}
    assert [c["name"] for c in store.SilverHistory(spark, lake.silver).committed()] == ["2025-02-10 00:00:01"]


def test_of_crawls_in_one_second_the_last_with_valid_elements_stays(spark, tmp_path):
    lake = jobs.Lake(str(tmp_path))
    gold = daily.run_crawls(pages(spark, {3: (1, ["[1]", "[]"]), 2: (1, [page("b"), "[]"]), 1: (1, [page("a"), "[]"])}), lake)
    assert counts(gold) == {"b": 1}
    assert [r.record for r in store.read_snapshots(spark, lake.bronze).collect()] == ["1"]


@pytest.mark.parametrize("where", ["promote_snapshots", "publish_gold"])
def test_a_stopped_run_is_completed_by_the_next_start(spark, tmp_path, monkeypatch, where):
    lake, first = jobs.Lake(str(tmp_path)), {1: (1, [page("old"), "[]"])}
    daily.run_crawls(pages(spark, first), lake)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    fetches = pages(spark, {**first, 2: (2, [page("new", "new"), "[]"])})
    with monkeypatch.context() as patch:
        patch.setattr(jobs, where, stop)
        with pytest.raises(KeyboardInterrupt):
            daily.run_crawls(fetches, lake)
    assert counts(store.read_published(spark, lake.gold_export())) == {"old": 1}
    assert counts(daily.run_crawls(fetches, lake)) == {"new": 2}
    ledger = daily.read_ledger(spark, lake)
    assert ledger.count() == ledger.distinct().count() == 6
    published = len(list((tmp_path / "gold/warehouse/aggregated_breweries").glob("v=*")))
    assert counts(daily.run_crawls(fetches, lake)) == {"new": 2}
    assert len(list((tmp_path / "gold/warehouse/aggregated_breweries").glob("v=*"))) == published


def test_no_complete_crawl_publishes_the_gold_of_the_history(spark, tmp_path, odd):
    base = read_table(spark, odd, "silver_history")
    gold = daily.run_crawls(pages(spark, {1: (1, [None])}), jobs.Lake(str(tmp_path)), base)
    assert spark_rows(gold) == spark_rows(jobs.gold_publish_counts(spark, odd))
