"""Exact duplicates: frequent texts are settled before the shuffle, all others after it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

#: Counters of each summary. Every digest on more than two in so many rows is found.
COUNTERS = 1024


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the whole text as 32 bytes; a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), 256))


def _summarise(counters: int):
    """Misra-Gries over one partition: at most ``counters`` digests with lower bounds of their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            found = batch.column(0).value_counts()
            held.update(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist())))
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = Counter({k: n - cut for k, n in held.items() if n > cut})
        yield pa.RecordBatch.from_pydict({"digest": pa.array(held.keys(), pa.binary()),
                                          "seen": pa.array(held.values(), pa.int64())})

    return run


def frequent_winners(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``(digest, copies, top)`` of the frequent digests in ``(id, digest)``: at most ``counters + 1`` rows.

    A summary undercounts by at most one in ``counters + 1`` rows, and all its counters add up
    to no more than the rows. So at most ``counters + 1`` digests reach the threshold,
    and every digest with twice that share does. Their copies are then counted exactly.
    """
    rows = digests.count()
    likely = (
        digests.select("digest").mapInArrow(_summarise(counters), "digest binary, seen bigint")
        .groupBy("digest").agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") * (counters + 1) >= rows).select("digest")
    )
    return (
        digests.join(F.broadcast(likely), "digest")
        .groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.max("id").alias("top"))
        .where("copies > 1")
    )


def _split(rows: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that a frequent winner removes at once, and rows that still have to meet their copies."""
    known = rows.join(F.broadcast(winners), "digest", "left")
    beaten = F.col("copies").isNotNull() & ~F.col("id").eqNullSafe(F.col("top"))
    return known.where(beaten), known.where(~beaten)


def _digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    shared_dir(docs.sparkSession)
    return docs.select(F.col(id_column).alias("id"), text_digest(text_column).alias("digest")).checkpoint()


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, digest``.

    Texts are copies when they are identical; a null text is empty. The copy with the
    largest id stays; a null id counts as the smallest, and of rows that repeat both id and
    text exactly one stays. Only ids and digests are shuffled, and of the frequent texts only
    the winners.
    """
    rows = _digests(docs, id_column, text_column)
    beaten, open_rows = _split(rows, frequent_winners(rows, counters))
    group = Window.partitionBy("digest")
    settled = open_rows.select(
        "id", F.max("id").over(group).alias("keep_id"),
        F.coalesce("copies", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.desc_nulls_last("id"))) == 1).alias("kept"), "digest",
    )
    return settled.unionByName(
        beaten.select("id", F.col("top").alias("keep_id"), F.col("copies").alias("group_size"),
                      F.lit(False).alias("kept"), "digest")
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                counters: int = COUNTERS) -> DataFrame:
    """``docs`` without exact copies, by the rules of :func:`find_copies`; columns stay as they are."""
    winners = frequent_winners(_digests(docs, id_column, text_column), counters)
    rows = docs.select(F.col(id_column).alias("id"), text_digest(text_column).alias("digest"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    best = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
    return _split(rows, winners)[1].withColumn("place", F.row_number().over(best)).where("place = 1").select("doc.*")
