"""The daily run from recorded API pages to published gold, which a later start completes if it was stopped.

Each crawl is one run. A ledger notes when its snapshot, its silver batch and the gold made from it are
committed, so every start does just the steps that are missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import crawl
from strata.plans import jobs
from strata.session import read_table, shared_dir
from strata.sources import lake as store

_LEDGER = "crawl_id bigint, snapshot string, layer string"
LAYERS = ("bronze", "silver", "gold")


def read_ledger(spark: SparkSession, lake: jobs.Lake) -> DataFrame:
    """``(crawl_id, snapshot, layer)``: one row per layer that a run has finished."""
    try:
        return spark.read.schema(_LEDGER).json(lake.ledger)
    except AnalysisException:
        return spark.createDataFrame([], _LEDGER)


def complete_runs(fetches: DataFrame) -> DataFrame:
    """``(crawl_id, snapshot, turn)`` of all complete crawls.

    Crawls that started in the same second have one snapshot name. They take turns, in the order of their start.
    """
    runs = crawl.crawl_end_report(fetches).where("outcome = 'complete'").withColumn("snapshot", crawl.snapshot_name("started_at"))
    order = Window.partitionBy("snapshot").orderBy("started_at", "crawl_id")
    return runs.select("crawl_id", "snapshot", F.row_number().over(order).alias("turn"))


def run_crawls(fetches: DataFrame, lake: jobs.Lake, base: DataFrame | None = None) -> DataFrame:
    """Take every complete crawl through bronze, silver and gold; returns the published gold.

    The crawls of one turn are stored and promoted together, each as a snapshot and a batch of its
    own that replaces an earlier one of that name. A failed crawl changes nothing, and one without a
    valid element only stores its snapshot. Gold is published once all are in.
    """
    spark = fetches.sparkSession
    shared_dir(spark)
    runs = complete_runs(fetches).checkpoint()  # one row per crawl

    def missing(layer: str) -> DataFrame:
        done = read_ledger(spark, lake).where(F.col("layer") == layer)
        return runs.join(done, "crawl_id", "left_anti").checkpoint()

    def finish(finished: DataFrame, layer: str) -> None:
        finished.select("crawl_id", "snapshot", F.lit(layer).alias("layer")).coalesce(1).write.mode("append").json(lake.ledger)

    open_runs = missing("silver")
    for turn in range(1, (open_runs.agg(F.max("turn")).first()[0] or 0) + 1):  # more than one only for crawls of one second
        new = missing("bronze").where(F.col("turn") == turn)
        if not new.isEmpty():
            records = crawl.crawl_records(fetches).join(new.select("crawl_id"), "crawl_id", "left_semi")
            store.write_snapshots(jobs.stored_positions(records), lake.bronze, names=new, replace=True)
            finish(new, "bronze")
        waiting = open_runs.where(F.col("turn") == turn)
        if not waiting.isEmpty():
            raw = store.read_snapshots(spark, lake.bronze).join(waiting.select("snapshot"), "snapshot", "left_semi")
            try:
                jobs.promote_snapshots(raw, lake, base)
            except ValueError:
                pass  # none of these snapshots has a valid element
            finish(waiting, "silver")

    unpublished = missing("gold")
    if unpublished.isEmpty():
        try:
            return store.read_published(spark, lake.gold_export())
        except FileNotFoundError:
            pass  # no crawl has ever been complete
    history = store.SilverHistory(spark, lake.silver, base)
    gold = jobs.publish_gold(history.read(), lake, history.newest())
    finish(unpublished, "gold")
    return gold


def api_to_gold_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All recorded crawls through the whole lake, on top of the existing history; returns gold after the last one."""
    lake = jobs.new_lake(spark, "api_to_gold_daily_runs")
    return run_crawls(read_table(spark, folder, "listing_pages"), lake, read_table(spark, folder, "silver_history"))
