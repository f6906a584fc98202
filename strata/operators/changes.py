"""Change tracking across silver batches: churn, renames, closures, lifetimes and SCD2.

All of them start from :func:`batch_versions` (one row per stamped batch and id) and a
small ordered list of batches. Per-id windows see at most one row per batch, so no
window partition grows with the number of listings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import norm_key, unicode_trim
from strata.operators.batches import batch_sequence, batch_versions, latest_stamp, stamped
from strata.schemas import BATCH_COLUMN as T
from strata.schemas import TRACKED_FIELDS


def _all_equal(a: str, b: str, fields: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{f}").eqNullSafe(F.col(f"{b}.{f}")) for f in fields])


def _numbered_versions(history: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    seq = batch_sequence(history)
    v = batch_versions(history, fields).join(seq.select(T, "batch_no"), T)
    return v, seq


def batch_churn(history: DataFrame, fields: list[str] = TRACKED_FIELDS) -> DataFrame:
    """Per stamped batch: listings, and ids added, removed and changed against the previous batch."""
    seq = batch_sequence(history)
    v = batch_versions(history, fields)
    cur = v.alias("c")
    prev = (
        v.join(seq.select(T, "next_batch"), T)
        .where(F.col("next_batch").isNotNull())
        .select(F.col("next_batch").alias(T), "id", *fields)
        .alias("p")
    )
    pairs = cur.join(prev, (F.col(f"c.{T}") == F.col(f"p.{T}")) & (F.col("c.id") == F.col("p.id")), "full_outer")
    per_batch = pairs.select(
        F.coalesce(F.col(f"c.{T}"), F.col(f"p.{T}")).alias(T),
        F.col("c.id").isNotNull().alias("in_cur"),
        F.col("p.id").isNotNull().alias("in_prev"),
        _all_equal("c", "p", fields).alias("same"),
    ).groupBy(T).agg(
        F.count_if("in_cur").alias("listings"),
        F.count_if(F.col("in_cur") & ~F.col("in_prev")).alias("added"),
        F.count_if(~F.col("in_cur") & F.col("in_prev")).alias("removed"),
        F.count_if(F.col("in_cur") & F.col("in_prev") & ~F.col("same")).alias("changed"),
    )
    first = F.col("previous_batch").isNull()
    return seq.join(per_batch, T, "left").select(
        T,
        "previous_batch",
        F.coalesce("listings", F.lit(0)).alias("listings"),
        *[F.when(first, F.lit(0)).otherwise(F.coalesce(c, F.lit(0))).cast("bigint").alias(c)
          for c in ("added", "removed", "changed")],
    )


def history_scd2(history: DataFrame, fields: list[str] = TRACKED_FIELDS) -> DataFrame:
    """Type-2 dimension: one row per listing version with ``valid_from`` / ``valid_to`` stamps."""
    v, seq = _numbered_versions(history, fields)
    w = Window.partitionBy("id").orderBy("batch_no")
    prev = {f: F.lag(f).over(w) for f in fields}
    starts = (
        F.lag("batch_no").over(w).isNull()
        | (F.lag("batch_no").over(w) != F.col("batch_no") - 1)
        | ~reduce(lambda a, b: a & b, [F.col(f).eqNullSafe(prev[f]) for f in fields])
    )
    marked = v.withColumn("_start", starts.cast("int")).withColumn(
        "_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    spans = marked.groupBy("id", "_version").agg(
        F.min(F.struct("batch_no", T, *fields)).alias("_first"),
        F.max("batch_no").alias("_last_no"),
    )
    ends = seq.select(F.col("batch_no").alias("_end_no"), F.col(T).alias("valid_to"))
    out = spans.join(ends, spans["_last_no"] + 1 == ends["_end_no"], "left").select(
        "id",
        *[F.col(f"_first.{f}").alias(f) for f in fields],
        F.col(f"_first.{T}").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return out


def record_lifetime(history: DataFrame) -> DataFrame:
    """Per id: first and last stamped batch, batches present, gaps between them, presence in the newest."""
    seq = batch_sequence(history)
    present = stamped(history).select(T, "id").distinct().join(seq.select(T, "batch_no"), T)
    newest_no = seq.agg(F.max("batch_no")).scalar()
    per_id = present.groupBy("id").agg(
        F.min(F.struct("batch_no", T)).alias("_f"),
        F.max(F.struct("batch_no", T)).alias("_l"),
        F.count("*").alias("batches"),
    )
    return per_id.select(
        "id",
        F.col(f"_f.{T}").alias("first_seen"),
        F.col(f"_l.{T}").alias("last_seen"),
        "batches",
        (F.col("_l.batch_no") - F.col("_f.batch_no") + 1 - F.col("batches")).cast("bigint").alias("gaps"),
        (F.col("_l.batch_no") == newest_no).alias("in_latest"),
    )


def name_changes(history: DataFrame, fields: list[str] = TRACKED_FIELDS) -> DataFrame:
    """Every rename between consecutive appearances of a listing in stamped batches."""
    v = batch_versions(history, fields)
    w = Window.partitionBy("id").orderBy(T)
    return (
        v.select("id", T, "name", F.lag("name").over(w).alias("old_name"), F.lag(T).over(w).alias("_prev"))
        .where(F.col("_prev").isNotNull() & ~F.col("name").eqNullSafe(F.col("old_name")))
        .select("id", F.col(T).alias("changed_at"), "old_name", F.col("name").alias("new_name"))
    )


def closures(history: DataFrame, fields: list[str] = TRACKED_FIELDS) -> DataFrame:
    """Per batch, ids that turned to type 'closed' or vanished from the previous batch."""
    v, seq = _numbered_versions(history, fields)
    w = Window.partitionBy("id").orderBy("batch_no")
    with_nb = v.select(
        "id", T, "batch_no", "brewery_type",
        F.lag("brewery_type").over(w).alias("_prev_type"),
        F.lag("batch_no").over(w).alias("_prev_no"),
        F.lead("batch_no").over(w).alias("_next_no"),
    )
    closed = with_nb.where(
        (norm_key("brewery_type") == "closed")
        & F.col("_prev_no").isNotNull()
        & ~F.coalesce(norm_key("_prev_type") == "closed", F.lit(False))
    ).select(T, "id", F.lit("closed").alias("event"), F.col("_prev_type").alias("previous_type"))
    gone = with_nb.where(F.col("_next_no").isNull() | (F.col("_next_no") != F.col("batch_no") + 1)).select(
        "id", (F.col("batch_no") + 1).alias("_at_no"), F.col("brewery_type").alias("previous_type")
    )
    vanished = gone.join(seq.select(F.col("batch_no").alias("_at_no"), T), "_at_no").select(
        T, "id", F.lit("vanished").alias("event"), "previous_type"
    )
    return closed.unionByName(vanished)


def fill_gaps(df: DataFrame) -> DataFrame:
    """One row per stamped batch and id from the id's first to its last appearance.

    In batches that lack the id its last version before the gap is carried forward, with ``filled`` true. Rows
    are made only for gaps: each appearance knows the next one of its id.
    """
    batches = batch_sequence(df).select(T, "batch_no")
    versions = batch_versions(df).join(batches, T).drop(T)
    following = F.lead("batch_no").over(Window.partitionBy("id").orderBy("batch_no"))
    until = F.coalesce(following - 1, F.col("batch_no"))
    rows = versions.withColumn("until", until).withColumn("at", F.explode(F.sequence("batch_no", "until")))
    return rows.join(batches.withColumnRenamed("batch_no", "at"), "at").select(
        T, "id", *TRACKED_FIELDS, (F.col("at") != F.col("batch_no")).alias("filled"))


def last_known(history: DataFrame, fields: list[str]) -> DataFrame:
    """One row per id of the newest batch, each field with its last value that isn't blank.

    Blank values are null, empty or only white space. Rows of one batch that disagree count with their smallest
    value. ``restored_fields`` names the fields whose value is older than the newest batch, ``oldest_source``
    the batch of the oldest value returned.
    """
    newest = latest_stamp(history)
    known = [F.min(F.when(unicode_trim(f) != "", F.col(f))).alias(f) for f in fields]
    per_batch = stamped(history).groupBy("id", T).agg(*known)
    last = [F.max(F.when(F.col(f).isNotNull(), F.struct(T, f))).alias(f) for f in fields]
    rows = per_batch.groupBy("id").agg(F.max(T).alias("seen"), *last).where(F.col("seen") == newest)
    older = F.array(*[F.when(F.col(f"{f}.{T}") < F.col("seen"), F.lit(f)) for f in sorted(fields)])
    return rows.select(
        "id", *[F.col(f"{f}.{f}").alias(f) for f in fields], F.array_compact(older).alias("restored_fields"),
        F.least(*[F.col(f"{f}.{T}") for f in fields]).alias("oldest_source"))
