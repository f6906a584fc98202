"""A stored type-2 dimension that takes one batch after another without being rebuilt."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.batches import batch_versions
from strata.schemas import TRACKED_FIELDS
from strata.sources.lake import commit_all, new_run, newest_by_name

_STATE = "state"


class Dimension:
    """One row per version of a listing, with the batches from which and until which it holds.

    Versions that have ended never change, so they are only added to. Those still valid lie in buckets by id, and a batch
    rewrites the buckets in which something changed. Each step becomes visible with one commit file; one that
    was stopped leaves nothing that is read. ``buckets`` counts when the dimension is made, later runs keep that number.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        fields = ["id", *TRACKED_FIELDS, "valid_from", "valid_to"]
        self.columns, self.schema = fields, ", ".join(f"{f} string" for f in fields)

    def _commits(self) -> dict:
        found = newest_by_name(self.spark, f"{self.root}/_commits")
        if _STATE in found:
            self.buckets = int(found[_STATE]["path"])
        return found

    def _rows(self, commits: dict, kind: str) -> DataFrame:
        paths = [c["path"] for name, c in commits.items() if name.startswith(kind) and c["path"]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def newest(self) -> str | None:
        """Stamp of the batch merged last."""
        commits = self._commits()
        return commits[_STATE]["source"] if _STATE in commits else None

    def read(self) -> DataFrame:
        commits = self._commits()
        rows = self._rows(commits, "ended").unionByName(self._rows(commits, "bucket"))
        return rows.withColumn("is_current", F.col("valid_to").isNull())

    def _store(self, ended: DataFrame, valid: DataFrame, touched: list[int], stamp: str | None) -> None:
        run = f"{self.root}/{new_run()}"
        ended.select(self.columns).write.parquet(f"{run}/ended")
        valid.select(*self.columns, "bucket").hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{run}/valid")
        filled = self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{run}/valid").select("bucket").distinct()
        filled = {r.bucket for r in filled.collect()}
        commit_all(self.spark, f"{self.root}/_commits", [
            (_STATE, str(self.buckets), stamp), (f"ended {run}", f"{run}/ended", stamp),
            *[(f"bucket {b}", f"{run}/valid/bucket={b}" if b in filled else None, stamp) for b in touched],
        ])

    def _bucket(self):
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int").alias("bucket")

    def create(self, versions: DataFrame, stamp: str | None) -> None:
        """Start from versions that cover all batches up to ``stamp``."""
        rows = versions.select(*self.columns, self._bucket())
        self._store(rows.where("valid_to IS NOT NULL"), rows.where("valid_to IS NULL"), list(range(self.buckets)), stamp)

    def merge(self, batch: DataFrame, stamp: str) -> None:
        """Add the batch ``stamp``: end the versions it lacks or changes, and begin new ones.

        Merging the newest batch again changes nothing. An older one raises ``ValueError``, as versions after it would be wrong.
        """
        commits, newest = self._commits(), self.newest()
        if newest is not None and stamp <= newest:
            if stamp == newest:
                return
            raise ValueError(f"batch {stamp} is older than {newest}, which is merged already")
        new = batch_versions(batch).select("id", F.struct(*TRACKED_FIELDS).alias("new"))
        old = self._rows(commits, "bucket").select("id", "valid_from", F.struct(*TRACKED_FIELDS).alias("old"))
        equal = reduce(lambda a, b: a & b, [F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")) for f in TRACKED_FIELDS])
        stays = F.col("old").isNotNull() & F.col("new").isNotNull() & equal
        both = old.join(new, "id", "full_outer").select("*", self._bucket(), stays.alias("stays")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = sorted(r.bucket for r in both.where("NOT stays").select("bucket").distinct().collect())
            ended = both.where("NOT stays AND old IS NOT NULL").select("id", "old.*", "valid_from", F.lit(stamp).alias("valid_to"))
            begin = F.when(F.col("stays"), F.col("valid_from")).otherwise(F.lit(stamp))
            valid = both.where(F.col("new").isNotNull() & F.col("bucket").isin(touched)).select(
                "id", "new.*", begin.alias("valid_from"), F.lit(None).cast("string").alias("valid_to"), "bucket")
            self._store(ended, valid, touched, stamp)
        finally:
            both.unpersist()
