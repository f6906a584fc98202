"""Data-quality profiles and integrity rules for silver batches and raw snapshots.

Profiles are computed as one wide aggregation per batch (a single scan, partial
aggregation before the shuffle) and only then unpivoted to one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import has_odd_padding, norm_key
from strata.operators.aggregates import smallest_k
from strata.operators.batches import first_row_per_key
from strata.schemas import BATCH_COLUMN

# A well-formed listing id: 36 characters of lower-case hex in 8-4-4-4-12 groups.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# Listing types the directory API documents.
KNOWN_TYPES = [
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar", "contract",
    "proprietor", "closed", "taproom", "location",
]


def is_uuid(col: Column) -> Column:
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))


def _string_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def null_rates(df: DataFrame, batch: str = BATCH_COLUMN) -> DataFrame:
    """Per (batch, column): rows, nulls, empty strings and the null rate."""
    cols = [c for c in df.columns if c != batch]
    strings = set(_string_columns(df, [batch]))
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(F.col(c) == "") if c in strings else F.lit(0).cast("bigint")).alias(f"e{i}"))
    wide = df.groupBy(batch).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"), F.col(f"e{i}").alias("empties"))
        for i, c in enumerate(cols)
    ])).alias("_s")
    return wide.select(batch, "rows", stacked).select(
        batch, "_s.column", "rows", "_s.nulls", "_s.empties",
        (F.col("_s.nulls") / F.col("rows")).cast("double").alias("null_rate"),
    )


def padding_anomalies(df: DataFrame, batch: str = BATCH_COLUMN, examples: int = 3) -> DataFrame:
    """Per (batch, column): values left padded with white space other than U+0020.

    ``examples`` holds up to three distinct such values, smallest first, found by a
    salted two-stage ranking so that no group is ever collected whole.
    """
    cols = _string_columns(df, [batch])
    hits = df.select(batch, F.explode(F.array(*[
        F.when(has_odd_padding(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c in cols
    ])).alias("_h")).where(F.col("_h").isNotNull()).select(batch, "_h.column", "_h.value")
    counts = hits.groupBy(batch, "column").agg(F.count("*").alias("padded"))
    picks = smallest_k(hits, [batch, "column"], "value", examples)
    on = counts[batch].eqNullSafe(picks[batch]) & (counts["column"] == picks["column"])
    return counts.join(picks, on, "left").select(counts[batch], counts["column"], "padded", "examples")


def rule_violations(df: DataFrame) -> DataFrame:
    """Adds ``rules``: names of the integrity rules a listing row breaks, ascending."""
    blank = lambda c: F.col(c).isNull() | (F.col(c) == "")
    lat, lon = F.col("latitude"), F.col("longitude")
    rules = [
        ("blank_key", blank("brewery_type") | blank("state_province") | blank("city")),
        ("coord_half", lat.isNull() != lon.isNull()),
        ("country_missing", F.col("country").isNull()),
        ("id_format", ~is_uuid(F.col("id"))),
        ("lat_range", F.coalesce(~lat.between(-90.0, 90.0), F.lit(False))),
        ("lon_range", F.coalesce(~lon.between(-180.0, 180.0), F.lit(False))),
        ("type_unknown", ~F.coalesce(norm_key("brewery_type").isin(*KNOWN_TYPES), F.lit(False))),
    ]
    arr = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return df.withColumn("rules", arr)


def batch_inventory(history: DataFrame, batch: str = BATCH_COLUMN) -> DataFrame:
    """Per stamp (null as one batch): rows, distinct ids, repeated rows, countries, null countries."""
    whole = history.groupBy(*history.columns).agg(F.count("*").alias("_n"))
    per = whole.groupBy(batch).agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        (F.sum("_n") - F.count("*")).alias("repeated_rows"),
        F.count_distinct("country").alias("countries"),
        F.coalesce(F.sum(F.when(F.col("country").isNull(), F.col("_n"))), F.lit(0)).alias("null_country_rows"),
    )
    newest = history.select(batch).agg(F.max(batch)).scalar()
    return per.select(
        batch, F.col("rows").cast("bigint").alias("rows"), "distinct_ids",
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"), "countries",
        F.col("null_country_rows").cast("bigint").alias("null_country_rows"),
        F.coalesce(F.col(batch) == newest, F.lit(False)).alias("is_latest"),
    ).orderBy(F.asc_nulls_first(batch))


def duplicate_ids(history: DataFrame, batch: str = BATCH_COLUMN) -> DataFrame:
    """(batch, id) pairs with more than one row, and whether all copies are identical."""
    whole = history.where(F.col(batch).isNotNull()).groupBy(*history.columns).agg(F.count("*").alias("_n"))
    return (
        whole.groupBy(batch, "id")
        .agg(F.sum("_n").alias("copies"), F.count("*").alias("distinct_versions"))
        .where(F.col("copies") > 1)
        .select(batch, "id", F.col("copies").cast("bigint").alias("copies"), "distinct_versions",
                (F.col("distinct_versions") == 1).alias("identical"))
    )


def case_variants(batch_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Normalised key tuples that cover more than one exact tuple."""
    exact = batch_rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return (
        exact.groupBy(*[norm_key(k).alias(k) for k in keys])
        .agg(F.count("*").alias("variants"), F.sum("_rows").cast("bigint").alias("rows"))
        .where(F.col("variants") > 1)
    )


def dedup_rows(batch_rows: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the row smallest in binary order over all columns in table order."""
    return first_row_per_key(batch_rows, [key])


def index_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """Number rows 1..n in a global order without moving them to one partition.

    The frame is range-partitioned by the sort, each partition numbers its own rows, and a
    per-partition offset (one row per partition) is added. The numbered frame is
    checkpointed so that both uses see the same partitioning.
    """
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    ordered = ordered.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    ).checkpoint()
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    offsets = sizes.select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off")
    )
    return ordered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_local") + 1).cast("bigint")
    ).drop("_pid", "_mid", "_local", "_off")


__all__ = [
    "UUID_PATTERN", "KNOWN_TYPES", "null_rates", "padding_anomalies", "rule_violations",
    "batch_inventory", "duplicate_ids", "case_variants", "dedup_rows", "index_rows",
]
