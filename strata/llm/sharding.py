"""Shards of near-equal size over virtual slots, with a stored map that rebalancing edits."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import run_dir, shared_dir

SLOTS = 4096


def slot_of(*columns: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: a hash of its columns, the same for ever."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def rebalance(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None,
              slots: int = SLOTS) -> dict[int, int]:
    """A new slot-to-shard map with near-equal bytes, changed as little as that allows.

    Slots without a shard, or whose shard is gone, are placed first, largest first, on the
    emptiest shard. Then slots move from the fullest shard to the emptiest one as long as
    that narrows the gap between the two. The work hangs on the number of slots alone.
    """
    placed = {s: k for s, k in (current or {}).items() if s < slots and k < shards}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += slot_bytes.get(slot, 0)
    for slot in sorted(set(range(slots)) - set(placed), key=lambda s: (-slot_bytes.get(s, 0), s)):
        placed[slot] = load.index(min(load))
        load[placed[slot]] += slot_bytes.get(slot, 0)
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        movable = [(slot_bytes.get(s, 0), s) for s, k in placed.items() if k == full and 0 < slot_bytes.get(s, 0) < gap]
        if not movable:
            return placed
        size, slot = min(movable, key=lambda m: (abs(2 * m[0] - gap), m[1]))
        placed[slot] = empty
        load[full], load[empty] = load[full] - size, load[empty] + size


def save_map(spark: SparkSession, placed: dict[int, int], root: str, version: int) -> None:
    """Store one version of the map. Each try has a folder of its own, so one that was cut short is in nobody's way."""
    spark.createDataFrame(sorted(placed.items()), "slot int, shard int").coalesce(1).write.parquet(
        f"{root}/version={version:06d}/try={uuid.uuid4().hex}")


def _stored(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of every version that was written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/try=*/_SUCCESS")
    found = [str(f.getPath().getParent().toString()) for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []]
    return {int(folder.rpartition("/version=")[2].partition("/")[0]): folder for folder in sorted(found, reverse=True)}


def load_map(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """``(slot, shard)`` of a stored version, the newest one by default."""
    stored = _stored(spark, root)
    return spark.read.schema("slot int, shard int").parquet(stored[max(stored) if version is None else version])


def shard_documents(docs: DataFrame, shards: int = 16, root: str | None = None, id_column: str = "doc_id",
                    text_column: str = "text", slots: int = SLOTS) -> DataFrame:
    """``(id, size, text_crc32, virtual_slot, shard, position)`` for every row of ``docs``.

    Size is the text's UTF-8 bytes, none for a null text, plus one. Shards get near-equal sums
    of sizes. ``position`` numbers the rows of a shard from 0 without gaps. The map is stored
    under ``root``; where one exists already, it is edited and stored as the next version, so
    that few records change their shard.

    Rows that repeat both id and text share a slot, all others are spread by their hash.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    root = root or run_dir(spark, "slot-map")
    raw = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(id_column).alias("id"), (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), slot_of(id_column, text_column, slots=slots).alias("virtual_slot"),
    ).checkpoint()
    totals = rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).collect()
    version, current = _newest(spark, root)
    save_map(spark, rebalance({t["virtual_slot"]: t["bytes"] for t in totals}, shards, current, slots), root, version + 1)
    # At most one row per slot on either side of these joins.
    counts = rows.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.join(F.broadcast(load_map(spark, root)), F.col("virtual_slot") == F.col("slot")).select(
        "slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    return rows.withColumn("place", F.row_number().over(inside) - 1).join(
        F.broadcast(places), F.col("virtual_slot") == F.col("slot")
    ).select("id", "size", "text_crc32", "virtual_slot", "shard", (F.col("offset") + F.col("place")).alias("position"))


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[int, int] | None]:
    newest = max(_stored(spark, root), default=0)
    return newest, {r["slot"]: r["shard"] for r in load_map(spark, root, newest).collect()} if newest else None
