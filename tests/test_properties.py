"""Properties that must hold for any input: idempotent trims, count laws, wave-size independence."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.text import trim_strings, unicode_trim
from strata.operators.aggregates import gold_counts
from strata.operators.batches import latest_batch
from strata.session import read_table
from tests.conftest import data_root

TEXT = st.text(alphabet=st.sampled_from([" ", "\t", "\n", " ", " ", "a", "B", "é", "-"]), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=6))
def test_trims_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    once = trim_strings(df)
    assert once.collect() == trim_strings(once).collect()
    assert [r[0] for r in df.select(unicode_trim("a")).collect()] == [
        a.strip(" \t\n  ") for a, _ in rows]


def test_gold_counts_sum_to_the_newest_batch(spark):
    for name in ["sf0.01", "odd", "sf0.001"]:
        h = read_table(spark, os.path.join(data_root(), name), "silver_history")
        newest = latest_batch(h)
        total = gold_counts(newest).agg(F.sum("aggregated_breweries")).first()[0]
        assert total == newest.count()


def test_pages_do_not_depend_on_wave_size(spark):
    from strata.sources import http

    folder = os.path.join(data_root(), "sf0.01")
    fetches = read_table(spark, folder, "listing_pages")
    # recorded responses of crawl 2 stand in for the live API
    best = fetches.where("crawl_id = 2").groupBy("page").agg(
        F.min(F.when(F.col("status") == 200, F.struct("fetched_at", "body"))).alias("r"))

    def fetch(reqs):
        return reqs.join(best, "page", "left").select(
            *reqs.columns, F.when(F.col("r").isNull(), 404).otherwise(200).cast("int").alias("status"),
            F.col("r.body").alias("body"), F.lit(None).cast("string").alias("error"))

    results = []
    for wave in (1, 3, 64):
        staging = tempfile.mkdtemp(prefix="strata-wave-")
        pages = http.read_paged_api(spark, "https://api.example.test/l?page={page}&per_page={per_page}",
                                    f"{staging}/s", fetch, wave=wave)
        results.append(sorted((r.page, r.pos, r.record) for r in http.concat_pages(pages).collect()))
    assert results[0] == results[1] == results[2]
    assert len(results[0]) > 0
