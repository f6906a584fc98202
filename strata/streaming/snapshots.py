"""Streams of stored snapshot elements: per-snapshot dedup and continuous silver/gold refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import stamp_text_from_name
from strata.operators import snapshots as snap
from strata.session import read_table, run_dir
from strata.streaming.common import read_epochs, run_available, table_stream, write_epoch


def first_valid_per_id(elements: DataFrame) -> DataFrame:
    """Per (snapshot, id) of valid elements, the smallest position and its text.

    A streaming aggregation: Spark keeps one row of state per key in its checkpointed
    state store, and the minimum does not depend on arrival order or batch split.
    """
    parsed = elements.select("snapshot", "pos", "record", snap.parse_record("record").alias("_p"))
    valid = parsed.where(snap.record_is_valid(F.col("_p"), F.col("record")))
    return valid.groupBy("snapshot", F.col("_p.id").alias("id")).agg(F.min(F.struct("pos", "record")).alias("_m"))


def stream_snapshot_dedup(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    root = run_dir(spark, "stream_snapshot_dedup")
    firsts = first_valid_per_id(table_stream(spark, folder, "bronze_records", max_files_per_trigger))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df.select("snapshot", "id", "_m.pos", "_m.record"), f"{root}/updates", epoch)

    run_available(firsts, f"{root}/checkpoint", batch, output_mode="update")
    log = read_epochs(spark, f"{root}/updates", "snapshot string, id string, pos bigint, record string, epoch bigint")
    return log.groupBy("snapshot", "id").agg(F.min(F.struct("pos", "record")).alias("_m")).select(
        "snapshot", "id", "_m.pos", "_m.record"
    )


def stream_gold_refresh(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Promote each arriving snapshot as a whole batch and republish gold after every trigger.

    The stream only tells which snapshots got rows; each is then read whole from the
    stored table. When more rows of a snapshot arrive later, it is promoted again and replaces
    its batch. Snapshots promoted before the stream began (in the given log) are skipped.
    """
    from strata.plans import jobs

    lake = jobs.new_lake(spark, "stream_gold_refresh")
    base = read_table(spark, folder, "silver_history")
    given_log = read_table(spark, folder, "promotion_log")
    arrivals = table_stream(spark, folder, "bronze_records", max_files_per_trigger).select("snapshot")

    def batch(df: DataFrame, epoch: int) -> None:
        names = jobs.unseen_snapshots(df.distinct(), given_log)
        todo = sorted(r[0] for r in names.collect())
        if todo:
            stored = read_table(spark, folder, "bronze_records")  # lists the files anew
            try:
                stamps = jobs.promote_snapshots(stored.where(F.col("snapshot").isin(todo)), lake, base)
            except ValueError:
                stamps = {}
            by_stamp = {stamp_text_from_name(n): n for n in todo}
            failed = [n for n in todo if stamp_text_from_name(n) not in stamps]
            jobs.log_promotions(spark, lake, stamps, by_stamp, failed)
            if stamps:
                jobs.publish_gold(jobs.silver_history(spark, lake, base), lake)

    run_available(arrivals, f"{lake.root}/checkpoint", batch)
    try:
        from strata.sources.lake import read_published

        return read_published(spark, lake.gold_export())
    except FileNotFoundError:
        return jobs.publish_gold(jobs.silver_history(spark, lake, base), lake)

