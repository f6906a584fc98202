"""Physical plans: the newest-batch filter and the key columns reach the Parquet scan,
and the gold plan runs without Python evaluation."""

import os

from strata.operators.aggregates import gold_counts
from strata.operators.batches import latest_batch
from strata.plans import current
from strata.session import read_table
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_pushes_filter_and_prunes_columns(spark):
    folder = os.path.join(data_root(), "sf0.01")
    gold = gold_counts(latest_batch(read_table(spark, folder, "silver_history")))
    gold.collect()
    plan = _plan(gold)
    assert "PushedFilters: [IsNotNull(execution_time)" in plan
    assert "ReadSchema: struct<brewery_type:string,city:string,state_province:string,execution_time:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_current_reports_stay_in_the_jvm(spark):
    folder = os.path.join(data_root(), "sf0.01")
    for fn in [current.type_share_by_state, current.top_cities_per_country, current.nearby_listing_pairs,
               current.fuzzy_name_duplicates, current.geo_outliers]:
        df = fn(spark, folder)
        df.collect()
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_snapshot_reads_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.01")
    from strata.plans import crawls

    df = crawls.stamp_formats(spark, folder)
    df.collect()
    assert "ReadSchema: struct<crawl_id:bigint,fetched_at:timestamp>" in _plan(df)
