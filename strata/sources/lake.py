"""Lake storage: bronze snapshots, the silver batch history and published gold.

Layout under a lake root::

    bronze/run=<id>/snapshot=<name>.json/part-*.json  one JSON line per element: pos, record
    bronze/_commits/                                   one JSON line per committed snapshot
    silver/run=<id>/batch=<yyyyMMdd_HHmmss>/country=<v>/part-*.parquet
    silver/_commits/                                   one JSON line per committed batch
    gold/<table>/v=<version>/part-*.parquet            catalog table versions
    gold/<table>/_commits/                             one JSON line per published version

Nothing here deletes files. A snapshot, a rerun of a batch, a compaction, or a new gold version
is written to a fresh folder and becomes visible by appending one commit line; readers take
the newest commit per snapshot, batch or table, so none is ever seen twice, in part or missing.
Old folders stay until the lake's retention job removes them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.stamps import compact_text
from strata.schemas import BATCH_COLUMN, RECORD_FIELDS, SILVER_COLUMNS, SILVER_SCHEMA

_COMMIT_SCHEMA = "name string, path string, seq bigint, committed_at string, rows bigint, source string"


def _version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _now() -> str:
    return time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())


def _append_commit(spark: SparkSession, log_dir: str, name: str | None, path: str, source: str | None = None) -> None:
    entry = [(name, path, time.time_ns(), _now(), None, source)]
    spark.createDataFrame(entry, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(log_dir)


def _newest_commits(spark: SparkSession, log_dir: str) -> DataFrame:
    """``(name, path, rows, source)``: the newest commit per name (a null name is one name)."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(log_dir)
    except AnalysisException:
        log = spark.createDataFrame([], _COMMIT_SCHEMA)
    newest = log.groupBy("name").agg(F.max(F.struct("seq", "path", "rows", "source")).alias("c"))
    return newest.select("name", "c.path", "c.rows", "c.source")


def _read_commits(spark: SparkSession, log_dir: str) -> list:
    return _newest_commits(spark, log_dir).collect()


def new_run() -> str:
    """Name of a new folder for the files of one run."""
    return f"run={_version()}"


def commit_all(spark: SparkSession, log_dir: str, entries: list[tuple[str, str | None, str | None]]) -> None:
    """Commit several ``(name, path, source)`` at once, in one file."""
    rows = [(name, path, time.time_ns(), _now(), None, source) for name, path, source in entries]
    spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(log_dir)


def newest_by_name(spark: SparkSession, log_dir: str) -> dict:
    """The newest commit of each name."""
    return {c["name"]: c for c in _read_commits(spark, log_dir)}


# ---------------------------------------------------------------- bronze

_SNAPSHOT_LINE = "pos bigint, record string"


def write_snapshots(records: DataFrame, bronze_root: str, names: DataFrame | None = None, replace: bool = False) -> str:
    """Store records ``(snapshot, pos, record)`` as JSON Lines, one folder per snapshot.

    Snapshots already committed are skipped, so rerunning an ingest never duplicates one; with
    ``replace`` they are replaced instead. A snapshot counts once its commit line is written, and what a
    stopped write leaves behind is never read. ``names`` lists in ``snapshot`` those to commit even without a record.
    """
    spark, log_dir = records.sparkSession, f"{bronze_root}/_commits"
    name = F.regexp_replace("snapshot", r"^.*/", "").alias("snapshot")
    rows = records.select(name, F.col("pos").cast("bigint"), "record", *[c for c in records.columns if c not in ("snapshot", "pos", "record")])
    known = _newest_commits(spark, log_dir).select(F.col("name").alias("snapshot"))
    if not replace:
        rows = rows.join(known, "snapshot", "left_anti")
    run = f"run={_version()}"
    rows.write.partitionBy("snapshot").json(f"{bronze_root}/{run}")
    stored = spark.read.schema("snapshot string").json(f"{bronze_root}/{run}").groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"))
    if names is not None:
        wanted = names.select(name).distinct()
        stored = stored.join(wanted if replace else wanted.join(known, "snapshot", "left_anti"), "snapshot", "full_outer")
    stored.select(
        F.col("snapshot").alias("name"), F.lit(run).alias("path"), F.lit(time.time_ns()).alias("seq"), F.lit(_now()).alias("committed_at"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
    ).coalesce(1).write.mode("append").json(log_dir)
    return bronze_root


def committed_snapshots(spark: SparkSession, bronze_root: str, prefix: str = "bronze/") -> DataFrame:
    """``(snapshot, rows)`` of all stored snapshots, also those without a record."""
    return _newest_commits(spark, f"{bronze_root}/_commits").select(F.concat(F.lit(prefix), "name").alias("snapshot"), "rows")


def read_snapshots(spark: SparkSession, bronze_root: str, prefix: str = "bronze/", more: str = "") -> DataFrame:
    """Records of all stored snapshots as ``(snapshot, pos, record)``; ``snapshot`` is the object key.

    ``more`` declares further columns that were stored with the records, such as ``crawl_id bigint``.
    """
    commits = _newest_commits(spark, f"{bronze_root}/_commits").where("rows > 0").select(
        F.substring_index("path", "=", -1).alias("run"), F.col("name").alias("snapshot"))
    runs = [f"{bronze_root}/run={r[0]}" for r in commits.select("run").distinct().collect()]
    fields = ", ".join(filter(None, [_SNAPSHOT_LINE, more]))
    if not runs:
        return spark.createDataFrame([], f"snapshot string, {fields}")
    df = (
        spark.read.schema(f"{fields}, run string, snapshot string").option("mode", "FAILFAST").option("basePath", bronze_root)
        .json(runs).join(commits, ["run", "snapshot"], "left_semi").drop("run")
    )
    return df.select(F.concat(F.lit(prefix), "snapshot").alias("snapshot"), *[c for c in df.columns if c != "snapshot"])


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A snapshot stored as one JSON array file, one row per element (multi-line mode)."""
    reader = spark.read.option("multiLine", True).option("encoding", "UTF-8").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a snapshot in either layout: a ``.json`` file holding one JSON array (multi-line
    mode) or JSON Lines (one record per line, splittable). Reading JSON Lines in
    multi-line mode would silently return one record per file, so the mode follows the
    suffix.
    """
    if path.rstrip("/").endswith(".json"):
        return read_json_array(spark, path, schema)
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Elements of the snapshot with the greatest name."""
    return raw.where(F.col("snapshot") == raw.select(F.max("snapshot")).scalar())


# ---------------------------------------------------------------- silver


class SilverHistory:
    """The country-partitioned silver history, optionally on top of an existing base table.

    ``base`` is the history written before this store existed (any DataFrame with the
    silver columns). Batches committed here replace base rows with the same stamp.

    With ``all_columns``, batches keep columns beyond those of silver. The commit of a batch names them, so
    reading needs no look into the files; batches without such a column give null.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None,
                 partition_by: tuple[str, ...] = ("country",), all_columns: bool = False):
        self.spark, self.root, self.base, self.partition_by = spark, root.rstrip("/"), base, partition_by
        self.all_columns = all_columns

    @property
    def log_dir(self) -> str:
        return f"{self.root}/_commits"

    def committed(self) -> list:
        return _read_commits(self.spark, self.log_dir)

    def newest(self) -> str | None:
        """Names the state of the newest batch: its stamp and the folder of its last commit, if it was committed here."""
        committed = {c["name"]: c["path"] for c in self.committed() if c["name"] is not None}
        base = None if self.base is None else self.base.agg(F.max(BATCH_COLUMN)).first()[0]
        stamp = max([*committed, *([base] if base else [])], default=None)
        return stamp and f"{stamp} {committed.get(stamp, '')}"

    def append_batch(self, batch: DataFrame, stamp: str | None) -> str:
        """Write one batch and commit it, replacing any earlier run of ``stamp``."""
        rows = batch.withColumn(BATCH_COLUMN, F.lit(stamp).cast("string"))
        return self.append_batches(rows, [stamp])[stamp]

    def append_batches(self, rows: DataFrame, stamps: list[str | None] | None = None) -> dict:
        """Write rows of one or more batches (by ``execution_time``) in one job, then commit each.

        Each batch lands in its own folder of a new run folder and is committed with one
        log line, which replaces any earlier run of the same stamp. Rows are rebalanced by
        batch and partition columns, so a country holding most rows is split across
        several files instead of one task. ``stamps`` lists the batches present when the
        caller already knows them; otherwise they are read from the rows (one per batch).
        """
        if stamps is None:
            stamps = [r[0] for r in rows.select(BATCH_COLUMN).distinct().collect()]
        run = f"{self.root}/run={_version()}"
        folder = F.coalesce(F.translate(F.regexp_replace(F.col(BATCH_COLUMN), " ", "_"), "-:", ""), F.lit("__null__"))
        more = [f for f in rows.schema.fields if f.name not in SILVER_COLUMNS] if self.all_columns else []
        out = rows.select(*[c for c in SILVER_COLUMNS if c in rows.columns], *[f.name for f in more]).withColumn("batch", folder)
        keys = ["batch", *self.partition_by]
        out.hint("rebalance", *keys).write.partitionBy(*keys).parquet(run)
        paths = {s: f"{run}/batch={compact_text(s) if s is not None else '__null__'}" for s in stamps}
        added = T.StructType(more).json() if more else None
        entries = [(s, p, time.time_ns(), _now(), None, added) for s, p in paths.items()]
        self.spark.createDataFrame(entries, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.log_dir)
        return paths

    def read(self) -> DataFrame:
        commits = self.committed()
        added = {f.name: f for c in commits if self.all_columns and c["source"]
                 for f in T.StructType.fromJson(json.loads(c["source"])).fields}
        more = [added[name] for name in sorted(added)]
        frames = []
        if commits:
            paths = [c["path"] for c in commits]
            data_cols = [f for f in SILVER_SCHEMA.fields if f.name not in self.partition_by] + more
            part_cols = [T.StructField("run", T.StringType()), T.StructField("batch", T.StringType())] + [
                f for f in SILVER_SCHEMA.fields if f.name in self.partition_by
            ]
            schema = T.StructType(data_cols + part_cols)
            lake = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
            frames.append(lake.select(*SILVER_COLUMNS, *added))
        if self.base is not None:
            stamps = [c["name"] for c in commits]
            base = self.base.select(*SILVER_COLUMNS)
            keep = ~F.col(BATCH_COLUMN).isin([s for s in stamps if s is not None]) if stamps else F.lit(True)
            if None in stamps:
                keep = keep & F.col(BATCH_COLUMN).isNotNull()
            frames.insert(0, base.where(F.coalesce(keep, F.lit(True))))
        if not frames:
            return self.spark.createDataFrame([], SILVER_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=self.all_columns)
        return out


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """A partitioned Parquet folder with partition values recovered from the paths."""
    reader = spark.read.option("basePath", root).option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(root)
    except AnalysisException as e:
        raise FileNotFoundError(f"no Parquet data under {root}") from e


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> str:
    """Write a new partitioned Parquet folder (the folder must not exist yet)."""
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)
    return path


# ---------------------------------------------------------------- gold


def publish_version(df: DataFrame, root: str, source: str | None = None) -> str:
    """Write ``df`` as a new version under ``root`` and commit it as the current one.

    ``source`` is kept with the commit and names what the version was made from.
    """
    path = f"{root.rstrip('/')}/v={_version()}"
    df.write.mode("errorifexists").parquet(path)
    _append_commit(df.sparkSession, f"{root.rstrip('/')}/_commits", "current", path, source)
    return path


def publish_partitioned(df: DataFrame, root: str, by: list[str]) -> str:
    """Write ``df`` partitioned by ``by`` as a new version under ``root`` and commit it.

    Rows keep the order they have within each task, so a frame sorted within partitions
    writes sorted files.
    """
    path = f"{root.rstrip('/')}/v={_version()}"
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    _append_commit(df.sparkSession, f"{root.rstrip('/')}/_commits", "current", path)
    return path


def current_version(spark: SparkSession, root: str) -> str:
    commits = _read_commits(spark, f"{root.rstrip('/')}/_commits")
    if not commits:
        raise FileNotFoundError(f"nothing published under {root}")
    return commits[0]["path"]


def published_source(spark: SparkSession, root: str) -> str | None:
    """What the current version was made from, as given to :func:`publish_version`; null if nothing is published."""
    return next((c["source"] for c in _read_commits(spark, f"{root.rstrip('/')}/_commits")), None)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, root))


def replace_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Publish ``df`` as a new version and point the catalog table ``name`` at it.

    The catalog entry is external, so replacing it drops metadata only. A managed table
    of the same name is refused rather than dropped.
    """
    spark = df.sparkSession
    path = publish_version(df, root)
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").where("col_name = 'Type'").collect()
        if kind and kind[0]["data_type"].upper() != "EXTERNAL":
            raise RuntimeError(f"table {name} is managed; refusing to replace it")
        spark.sql(f"DROP TABLE `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def export_parquet(df: DataFrame, root: str, order: list[Column], source: str | None = None) -> str:
    """Export rows as one Parquet file (a new version under ``root``), sorted by ``order``.

    The task that writes the file also sorts it: partitions sorted before could arrive in any order.
    """
    return publish_version(df.repartition(1).sortWithinPartitions(*order), root, source)


__all__ = [
    "write_snapshots", "read_snapshots", "committed_snapshots", "published_source", "read_json_array", "latest_snapshot", "SilverHistory",
    "read_partitioned", "write_partitioned", "publish_version", "current_version", "read_published",
    "replace_table", "export_parquet", "RECORD_FIELDS",
]
