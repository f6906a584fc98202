"""Ways into the lake beside the daily run: audited snapshots, existing buckets and existing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.records import json_value, parse_record, record_is_valid
from strata.functions.stamps import stamp_text_from_name
from strata.operators.batches import ensure_batch_column
from strata.plans import jobs
from strata.schemas import BATCH_COLUMN, GOLD_KEYS, GOLD_MEASURE, RECORD_FIELDS
from strata.session import read_table, shared_dir
from strata.sources import lake as store
from strata.sources.arrays import read_array_snapshots

#: A snapshot is held back if its size differs by more from that of the batch published before it.
LEAST_RATIO, GREATEST_RATIO = 0.8, 1.25

_AUDIT = ("snapshot string, elements bigint, valid_elements bigint, compared_with string, size_ratio double, "
          "failed_checks array<string>, published boolean")


def snapshot_contents(raw: DataFrame) -> DataFrame:
    """``(snapshot, elements, valid_elements, complete)`` per snapshot.

    ``complete`` tells whether each record field is a key of some valid element.
    """
    valid = record_is_valid(parse_record("record"), "record")
    keys = F.map_keys(F.try_variant_get(json_value("record"), "$", "map<string,variant>"))
    rows = raw.select("snapshot", F.when(valid, keys).alias("keys"))
    has = [F.coalesce(F.bool_or(F.array_contains("keys", f)), F.lit(False)) for f in RECORD_FIELDS]
    complete = has[0]
    for h in has[1:]:
        complete = complete & h
    return rows.groupBy("snapshot").agg(F.count(F.lit(1)).alias("elements"), F.count("keys").alias("valid_elements"), complete.alias("complete"))


def audit(contents: list, stamp: str | None, size: int) -> list[tuple]:
    """Decide on each snapshot in turn; ``stamp`` and ``size`` are those of the batch published last.

    A published snapshot is what the next one is compared with; one that is held back is not.
    """
    out = []
    for snapshot, elements, valid, complete in sorted(contents):
        ratio = valid / size if stamp is not None else None
        failed = [] if complete else ["schema"]
        if ratio is not None and not LEAST_RATIO <= ratio <= GREATEST_RATIO:
            failed.append("size")
        out.append((snapshot, elements, valid, stamp, ratio, failed, not failed))
        if not failed:
            stamp, size = stamp_text_from_name(snapshot), valid
    return out


def promote_audited(raw: DataFrame, lake: jobs.Lake, base: DataFrame | None = None) -> DataFrame:
    """Promote the snapshots that pass their audit, hold back the others, and rebuild gold; returns the audit.

    Each snapshot comes down to one small row before they are judged one after another. Held ones
    leave an alert and change nothing else.
    """
    spark = raw.sparkSession
    history = store.SilverHistory(spark, lake.silver, base).read()
    newest = history.where(F.col(BATCH_COLUMN).isNotNull()).groupBy(BATCH_COLUMN).count().orderBy(F.desc(BATCH_COLUMN)).first()
    stamp, size = newest or (None, 0)
    rows = audit([tuple(r) for r in snapshot_contents(raw).collect()], stamp, size)
    published = [row[0] for row in rows if row[-1]]
    if published:
        jobs.promote_snapshots(raw.where(F.col("snapshot").isin(published)), lake, base)
        stamp = stamp_text_from_name(published[-1])
    found = spark.createDataFrame(rows, _AUDIT).coalesce(1)
    found.where("NOT published").write.mode("append").json(lake.table("alerts"))
    path = store.publish_version(found, lake.table("audit"))
    history = store.SilverHistory(spark, lake.silver, base).read()
    jobs.publish_gold(history.where(F.col(BATCH_COLUMN) == F.lit(stamp)), lake)
    return spark.read.parquet(path)


def audited_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Audit all pending snapshots on top of the existing history."""
    lake = jobs.new_lake(spark, "audited_promotion")
    return promote_audited(read_table(spark, folder, "bronze_records"), lake, read_table(spark, folder, "silver_history"))


def take_over_bucket(spark: SparkSession, bucket: str, lake: jobs.Lake) -> DataFrame:
    """Promote every array file of a bucket as a batch of its own; returns the rows of the history.

    The files are read once and stored as the lake's own snapshots, from which they are promoted. A file
    without a valid element adds no batch; elements that can't be promoted are quarantined. Taking a file over
    again replaces its batch.
    """
    shared_dir(spark)
    store.write_snapshots(read_array_snapshots(spark, bucket), lake.bronze, replace=True)
    try:
        jobs.promote_snapshots(store.read_snapshots(spark, lake.bronze), lake)
    except ValueError:
        pass  # no file has a valid element
    return store.SilverHistory(spark, lake.silver).read().select(*jobs.PROMOTED_COLUMNS)


def publish_folder(spark: SparkSession, root: str, lake: jobs.Lake, run_ts: str) -> DataFrame:
    """Gold from an existing folder of Parquet files below ``country=<value>/``.

    If no file has a batch stamp, all rows are one batch of this run. If some have, the newest stamp is
    the batch, and rows without one don't count. A folder without files gives no rows. The files stay as they are.
    """
    try:
        history = store.read_partitioned(spark, root)
    except FileNotFoundError:
        history = spark.createDataFrame([], store.SILVER_SCHEMA)
    return jobs.publish_gold(ensure_batch_column(history, run_ts), lake).select(*GOLD_KEYS, GOLD_MEASURE)
