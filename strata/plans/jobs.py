"""The lake's jobs: bronze ingest, silver promotion, gold publishing and their compositions.

Each job writes under a lake root that the caller passes; the ``(spark, folder)`` entry
points create a fresh lake under the session's shared folder, run the job over the
tables in ``folder``, and return what the job wrote, read back from storage.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.stamps import stamp_from_name, stamp_text_from_name
from strata.operators import crawl, quality
from strata.operators import snapshots as snap
from strata.operators.aggregates import count_by, count_order
from strata.operators.batches import batch_versions, latest_batch, stamped
from strata.operators.changes import fill_gaps, last_known
from strata.operators.changes import history_scd2 as scd2
from strata.operators.spelling import respell, trim_columns
from strata.plans.current import export_current_json_rows
from strata.schemas import (
    ADDED_FIELDS, BATCH_COLUMN, COORDINATES, GOLD_KEYS, GOLD_MEASURE, RECORD_FIELDS, SILVER_COLUMNS, SILVER_SCHEMA, TRACKED_FIELDS,
)
from strata.session import read_table, run_dir
from strata.sources import http
from strata.sources import lake as store
from strata.sources.dimension import Dimension

GOLD_TABLE = "aggregated_breweries"
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def ledger(self) -> str:
        return f"{self.root}/run_ledger"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def promotion_log(self) -> str:
        return f"{self.root}/promotion_log"

    def gold_table(self, name: str = GOLD_TABLE) -> str:
        return f"{self.root}/gold/tables/{name}"

    def gold_export(self, name: str = GOLD_TABLE) -> str:
        return f"{self.root}/gold/warehouse/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def new_lake(spark: SparkSession, job: str) -> Lake:
    return Lake(run_dir(spark, job))


# ------------------------------------------------------------------ bronze

PAGE_SHIFT = 32  # position in a snapshot: the page, then 32 bits for the index in it, which is an int


def stored_positions(records: DataFrame) -> DataFrame:
    """Records of crawls as they are stored: one position from page and index, and the crawl they came from."""
    pos = F.shiftleft(F.col("page").cast("bigint"), PAGE_SHIFT) + F.col("pos")
    return records.select("snapshot", pos.alias("pos"), "record", "crawl_id")


def ingest_crawls(fetches: DataFrame, lake: Lake) -> DataFrame:
    """Store one raw snapshot per complete crawl that holds records.

    Failed or unfinished crawls write nothing. Returns ``(snapshot, rows)`` of all stored snapshots.
    """
    written = Observation("bronze_records")
    records = stored_positions(crawl.crawl_records(fetches)).observe(written, F.count("*").alias("records"))
    store.write_snapshots(records, lake.bronze)
    log.info("bronze: %s records of complete crawls observed during the write", written.get.get("records", 0))
    return store.committed_snapshots(fetches.sparkSession, lake.bronze)


def ingest_apis(apis: DataFrame, lake: Lake, fetcher: http.Fetcher | None = None, **paging: int) -> DataFrame:
    """Page through live APIs and store one raw snapshot per complete crawl that holds records.

    ``apis`` has a ``crawl_id``, the ``url`` to page through and ``started_at``, which names the snapshot. Returns
    how each crawl went, by ``api``; see :func:`strata.sources.http.page_apis`, which also takes ``paging``.
    """
    apis = apis.withColumn("api", F.col("crawl_id"))
    pages, stops = http.page_apis(apis, lake.table(f"fetched_pages/{uuid.uuid4().hex}"), fetcher, **paging)
    complete = stops.where("outcome = 'complete'").join(apis, "api").select(
        "api", "crawl_id", crawl.snapshot_name("started_at").alias("snapshot"))
    store.write_snapshots(stored_positions(http.concat_pages(pages).join(complete, "api")), lake.bronze)
    return stops


def stored_crawls(spark: SparkSession, lake: Lake) -> DataFrame:
    """The records of all stored crawls with the page and place they came from."""
    return store.read_snapshots(spark, lake.bronze, more="crawl_id bigint").select(
        "crawl_id",
        F.shiftright("pos", PAGE_SHIFT).alias("page"),
        F.col("pos").bitwiseAND(F.lit((1 << PAGE_SHIFT) - 1)).cast("int").alias("pos"),
        F.get_json_object("record", "$.id").alias("id"),
        "record", "snapshot",
    )


def bronze_ingest_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze job over recorded page fetches; returns the stored records, read back."""
    lake = new_lake(spark, "bronze_ingest_crawl")
    ingest_crawls(read_table(spark, folder, "listing_pages"), lake)
    return stored_crawls(spark, lake)


# ------------------------------------------------------------------ silver

PROMOTED_COLUMNS = [*RECORD_FIELDS, BATCH_COLUMN]


def add_quarantined(rows: DataFrame, path: str) -> None:
    """Append the elements of ``rows`` that the quarantine table doesn't hold yet."""
    try:
        known = rows.sparkSession.read.schema(rows.schema).parquet(path).select("snapshot", "pos").distinct()
        rows = rows.join(known, ["snapshot", "pos"], "left_anti").select(*rows.columns)
    except AnalysisException:
        pass  # the first snapshots
    rows.write.mode("append").parquet(path)


def promote_snapshots(raw: DataFrame, lake: Lake, base: DataFrame | None = None,
                      drop_country: str | None = None, all_fields: bool = False) -> dict:
    """Promote every snapshot present in ``raw`` as its own silver batch, in one write.

    Invalid elements go to the quarantine table with snapshot, position and text. Each
    batch is stamped from its snapshot's name; promoting a stamp again replaces that
    batch. Raises ``ValueError`` before writing anything if no element is valid.
    With ``all_fields``, keys beyond the record fields become further columns of the history.
    Returns ``{stamp: folder}`` of the committed batches.
    """
    spark = raw.sparkSession
    rows = snap.promote_all_fields(raw) if all_fields else snap.promote(raw)
    if drop_country is not None:
        rows = rows.where(~F.col("country").eqNullSafe(F.lit(drop_country)))
    # The parsed rows feed three actions; keep them for the duration (recomputed if lost).
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stamps = sorted(r[0] for r in rows.select(BATCH_COLUMN).distinct().collect())
        if not stamps:
            raise ValueError("no valid element to promote")
        add_quarantined(snap.quarantine(raw), lake.quarantine)
        history = store.SilverHistory(spark, lake.silver, base, all_columns=all_fields)
        return history.append_batches(rows, stamps)
    finally:
        rows.unpersist()


def log_promotions(spark: SparkSession, lake: Lake, stamps: dict, names: dict, failed: list | None = None) -> None:
    """Append one 'succeeded' row per committed batch and one 'failed' row per snapshot left out."""
    import time

    now = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
    rows = [(names[s], s, now, "succeeded") for s in sorted(stamps)]
    rows += [(n, None, now, "failed") for n in (failed or [])]
    if rows:
        schema = "snapshot string, execution_time string, finished_at string, state string"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(lake.promotion_log)


def silver_history(spark: SparkSession, lake: Lake, base: DataFrame | None) -> DataFrame:
    return store.SilverHistory(spark, lake.silver, base).read()


def silver_promote_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Silver job: promote the newest stored snapshot; returns the committed batch."""
    lake = new_lake(spark, "silver_promote_latest")
    raw = read_table(spark, folder, "bronze_records")
    paths = promote_snapshots(snap.newest_snapshot(raw), lake)
    (path,) = paths.values()
    batch = spark.read.schema(store.SILVER_SCHEMA).parquet(path)
    return batch.select(*PROMOTED_COLUMNS)


def silver_keep_new_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Promote all stored snapshots with every field they have; returns the whole history."""
    lake = new_lake(spark, "silver_keep_new_fields")
    base = read_table(spark, folder, "silver_history")
    try:
        promote_snapshots(read_table(spark, folder, "bronze_records"), lake, base, all_fields=True)
    except ValueError:
        pass  # no snapshot has a valid element
    history = store.SilverHistory(spark, lake.silver, base, all_columns=True).read()
    added = [F.col(c) if c in history.columns else F.lit(None).cast(kind).alias(c) for c, kind in ADDED_FIELDS.items()]
    return history.select(*SILVER_COLUMNS, *added)


# ------------------------------------------------------------------ gold


def publish_gold(history: DataFrame, lake: Lake, source: str | None = None) -> DataFrame:
    """Count the newest batch per type, state and city; replace the table and the export.

    ``source`` names the state of the history that gold is made from, for later runs to compare.
    """
    spark = history.sparkSession
    gold = count_by(latest_batch(history), GOLD_KEYS, GOLD_MEASURE)
    store.replace_table(gold, GOLD_TABLE, lake.gold_table())
    store.export_parquet(spark.table(GOLD_TABLE), lake.gold_export(), count_order(GOLD_MEASURE, GOLD_KEYS), source)
    return store.read_published(spark, lake.gold_export())


def gold_publish_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gold job over the silver history; returns the exported rows in published order."""
    lake = new_lake(spark, "gold_publish_counts")
    return publish_gold(read_table(spark, folder, "silver_history"), lake)


def medallion_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the newest stored snapshot into the existing history, then publish gold."""
    lake = new_lake(spark, "medallion_daily_run")
    base = read_table(spark, folder, "silver_history")
    raw = read_table(spark, folder, "bronze_records")
    promote_snapshots(snap.newest_snapshot(raw), lake, base)
    return publish_gold(silver_history(spark, lake, base), lake)


def run_medallion(fetches: DataFrame, lake: Lake, base: DataFrame | None = None) -> DataFrame:
    """The whole daily run from recorded or fetched API pages.

    Bronze stores each complete crawl as a snapshot, silver promotes the newest stored
    snapshot into the history (over ``base``), and gold is rebuilt and published.
    """
    spark = fetches.sparkSession
    ingest_crawls(fetches, lake)
    stored = store.read_snapshots(spark, lake.bronze)
    promote_snapshots(store.latest_snapshot(stored), lake, base)
    return publish_gold(silver_history(spark, lake, base), lake)


def unseen_snapshots(raw: DataFrame, *logs: DataFrame) -> DataFrame:
    """Snapshot names in ``raw`` with no 'succeeded' row in any promotion log."""
    names = raw.select("snapshot").distinct()
    for log in logs:
        done = log.where(F.col("state") == "succeeded").select("snapshot").distinct()
        names = names.join(done, "snapshot", "left_anti")
    return names


def refresh_incremental(raw: DataFrame, log: DataFrame, lake: Lake, base: DataFrame | None,
                        chunk: int = 64) -> DataFrame:
    """Promote every unseen snapshot (oldest name first, each stamped from its name), then gold.

    Unseen names are listed once (one per stored snapshot) and promoted ``chunk`` at a
    time, each chunk one write job and one commit followed by its log rows, so a restart
    resumes after the last committed chunk and never adds a batch twice. A snapshot
    without any valid element is logged as 'failed' once. Gold is rebuilt at the end, unless the
    published one was made from the newest batch as it now is.
    """
    spark = raw.sparkSession
    own_log = read_promotion_log(spark, lake)
    todo = unseen_snapshots(raw, log, own_log)
    known_failed = {r[0] for r in own_log.where("state = 'failed'").select("snapshot").distinct().collect()}
    names = [r[0] for r in todo.orderBy("snapshot").collect()]
    for i in range(0, len(names), chunk):
        part_names = names[i:i + chunk]
        try:
            stamps = promote_snapshots(raw.where(F.col("snapshot").isin(part_names)), lake, base)
        except ValueError:
            stamps = {}
        by_stamp = {stamp_text_from_name(n): n for n in part_names}
        failed = [n for n in part_names if stamp_text_from_name(n) not in stamps and n not in known_failed]
        log_promotions(spark, lake, stamps, by_stamp, failed)
    history = store.SilverHistory(spark, lake.silver, base)
    newest = history.newest()
    if newest and store.published_source(spark, lake.gold_export()) == newest:
        return store.read_published(spark, lake.gold_export())
    return publish_gold(history.read(), lake, newest)


def read_promotion_log(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = "snapshot string, execution_time string, finished_at string, state string"
    try:
        return spark.read.schema(schema).json(lake.promotion_log)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def incremental_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "incremental_refresh_restart")
    return refresh_incremental(
        read_table(spark, folder, "bronze_records"), read_table(spark, folder, "promotion_log"), lake,
        read_table(spark, folder, "silver_history"),
    )


def history_rerun_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the newest snapshot, then rerun it without its most frequent country."""
    lake = new_lake(spark, "history_rerun_replace")
    base = read_table(spark, folder, "silver_history")
    newest = snap.newest_snapshot(read_table(spark, folder, "bronze_records"))
    promote_snapshots(newest, lake, base)
    top = (
        snap.promote(newest).where(F.col("country").isNotNull()).groupBy("country").count()
        .orderBy(F.desc("count"), F.asc("country")).select("country").limit(1).collect()
    )
    promote_snapshots(newest, lake, base, drop_country=top[0][0] if top else None)
    h = silver_history(spark, lake, base)
    return h.groupBy(BATCH_COLUMN, "country").agg(F.count("*").alias("rows"))


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite every batch of the history into rebalanced files, committed batch by batch."""
    lake = new_lake(spark, "history_compaction")
    base = read_table(spark, folder, "silver_history")
    store.SilverHistory(spark, lake.silver, base).append_batches(base)
    return store.SilverHistory(spark, lake.silver).read()


# ------------------------------------------------------------------ exports


def export_current_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current batch as JSON Lines (nulls kept) and return ``(id, json)`` read back."""
    lake = new_lake(spark, "export_current_json")
    rows = latest_batch(read_table(spark, folder, "silver_history"))
    out = lake.table("current_json")
    export_current_json_rows(rows).select("json").write.text(out)
    text = spark.read.text(out)
    return text.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))


def gold_export_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Gold counts per country, written one folder per country, each sorted by count."""
    lake = new_lake(spark, "gold_export_by_country")
    rows = latest_batch(read_table(spark, folder, "silver_history"))
    keys = ["country", *GOLD_KEYS]
    counted = rows.groupBy(*keys).agg(F.count("*").alias(GOLD_MEASURE))
    order = [F.col("country"), F.desc(GOLD_MEASURE), *[F.asc_nulls_last(k) for k in GOLD_KEYS]]
    ordered = counted.repartitionByRange(*order).sortWithinPartitions(*order)  # a large country fills several files
    root = lake.gold_export("aggregated_breweries_by_country")
    store.publish_partitioned(ordered, root, ["country"])
    schema = "brewery_type string, state_province string, city string, aggregated_breweries bigint, country string"
    back = spark.read.schema(schema).parquet(store.current_version(spark, root))
    return back.select(*keys, GOLD_MEASURE)


def gold_history_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Gold counts of every stamped batch, written partitioned by batch stamp."""
    lake = new_lake(spark, "gold_history_all_batches")
    h = stamped(read_table(spark, folder, "silver_history"))
    counts = h.groupBy(BATCH_COLUMN, *GOLD_KEYS).agg(F.count("*").alias(GOLD_MEASURE))
    out = lake.table("gold_history")
    counts.write.partitionBy(BATCH_COLUMN).parquet(out)
    schema = "brewery_type string, state_province string, city string, aggregated_breweries bigint, execution_time string"
    return spark.read.schema(schema).parquet(out).select(BATCH_COLUMN, *GOLD_KEYS, GOLD_MEASURE)


def quarantine_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "quarantine_malformed_records")
    snap.quarantine(read_table(spark, folder, "bronze_records")).write.parquet(lake.quarantine)
    return spark.read.parquet(lake.quarantine)


def dq_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Number the current batch's rows, quarantine rows breaking a rule, pass the rest on."""
    lake = new_lake(spark, "dq_rule_violations")
    rows = latest_batch(read_table(spark, folder, "silver_history"))
    numbered = quality.rule_violations(quality.index_rows(rows, [F.asc_nulls_first(c) for c in rows.columns]))
    bad = F.size("rules") > 0
    numbered.where(bad).select("id", "row_no", "rules").write.parquet(lake.table("dq_quarantine"))
    numbered.where(~bad).select(*rows.columns).write.parquet(lake.table("dq_passed"))
    return spark.read.parquet(lake.table("dq_quarantine"))


def history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Build the listing dimension from all batches but the newest, merge that one in as a later run does, and return it."""
    lake = new_lake(spark, "history_scd2")
    history = read_table(spark, folder, "silver_history")
    dimension = Dimension(spark, lake.table("listing_dimension"))
    stamps = [r[0] for r in stamped(history).select(BATCH_COLUMN).distinct().orderBy(F.desc(BATCH_COLUMN)).limit(2).collect()]
    newest, before = [*stamps, None, None][:2]
    dimension.create(scd2(history.where(F.col(BATCH_COLUMN) <= F.lit(before))), before)
    if newest is not None:
        dimension.merge(history.where(F.col(BATCH_COLUMN) == newest), newest)
    return dimension.read()


def history_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history with its gaps filled beside the original, and return it."""
    lake = new_lake(spark, "history_gap_repair")
    store.publish_version(fill_gaps(read_table(spark, folder, "silver_history")), lake.table("repaired_history"))
    return store.read_published(spark, lake.table("repaired_history"))


RESPELLED = ["brewery_type", "city", "state_province", "state", "country"]


def history_clean_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history with one spelling per type and place beside the original, and return it."""
    lake = new_lake(spark, "history_clean_rebuild")
    texts = [c for c in SILVER_COLUMNS if c not in ("id", BATCH_COLUMN, *COORDINATES)]
    rows = trim_columns(read_table(spark, folder, "silver_history").select(*SILVER_COLUMNS), texts)
    root = lake.table("clean_history")
    store.publish_partitioned(respell(rows, RESPELLED).hint("rebalance", "country"), root, ["country"])
    return spark.read.schema(SILVER_SCHEMA).parquet(store.current_version(spark, root)).select(*SILVER_COLUMNS)


# ------------------------------------------------------------------ directory merge

KNOWN_FIELDS = ["name", "brewery_type", "address_1", "city", "state_province", "postal_code", "country", "phone", "website_url"]


def directory_last_known_values(spark: SparkSession, folder: str) -> DataFrame:
    """Promote all stored snapshots, then publish the newest batch with its blank fields restored from older ones."""
    lake = new_lake(spark, "directory_last_known_values")
    base = read_table(spark, folder, "silver_history")
    try:
        promote_snapshots(read_table(spark, folder, "bronze_records"), lake, base)
    except ValueError:
        pass  # no snapshot has a valid element
    directory = last_known(silver_history(spark, lake, base), KNOWN_FIELDS)
    return store.replace_table(directory, "listing_directory", lake.table("listing_directory"))


DIRECTORY_FIELDS = [*TRACKED_FIELDS, "longitude", "latitude"]


def merge_directory(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots into a directory keyed by id, in ascending snapshot order.

    ``current`` has ``id``, the directory fields, ``first_seen``, ``last_seen``;
    ``snapshots`` has ``snapshot``, ``pos`` and ``record``. Each id takes the values of the
    latest snapshot holding it (its greatest position there); ids absent from the newest
    snapshot are soft-deleted. Applying a snapshot again gives the same directory.
    """
    parsed = snap.parse_snapshot(snapshots, trim=True)
    latest = snap.latest_per_id(parsed)
    stamp = stamp_from_name("snapshot")
    incoming = latest.select("id", *DIRECTORY_FIELDS, stamp.alias("_at"))
    cur = current.select("id", *DIRECTORY_FIELDS, F.col("last_seen").alias("_at"), "first_seen")
    newest = F.greatest(snapshots.select(F.max(stamp_from_name("snapshot"))).scalar(), current.select(F.max("last_seen")).scalar())
    allv = cur.unionByName(incoming.withColumn("first_seen", F.col("_at")))
    merged = allv.groupBy("id").agg(
        F.max(F.struct("_at", *DIRECTORY_FIELDS)).alias("_v"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged.select(
        "id", *[F.col(f"_v.{f}").alias(f) for f in DIRECTORY_FIELDS],
        "first_seen", F.col("_v._at").alias("last_seen"),
        (F.col("_v._at") != newest).alias("is_deleted"),
    )


def directory_merge_pending(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "directory_merge_pending")
    h = read_table(spark, folder, "silver_history")
    newest = latest_batch(h)
    start = batch_versions(newest, DIRECTORY_FIELDS).select(
        "id", *DIRECTORY_FIELDS, F.col(BATCH_COLUMN).alias("first_seen"), F.col(BATCH_COLUMN).alias("last_seen")
    )
    merged = merge_directory(start, read_table(spark, folder, "bronze_records"))
    out = lake.table("directory")
    store.publish_version(merged, out)
    cols = ["id", "name", "brewery_type", "city", "state_province", "country", "phone", "website_url",
            "address_1", "longitude", "latitude", "first_seen", "last_seen", "is_deleted"]
    return store.read_published(spark, out).select(*cols)


