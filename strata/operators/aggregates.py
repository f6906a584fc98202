"""Gold aggregates: counts by keys, sorting by count, rollups, shares and analyst SQL.

Every aggregate here is a hash aggregation with a map-side partial step, so a key that
holds a third of all rows is combined inside each input task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.batches import batch_sequence, stamped
from strata.schemas import BATCH_COLUMN, GOLD_KEYS, GOLD_MEASURE


def count_by(df: DataFrame, keys: list[str] = GOLD_KEYS, alias: str = GOLD_MEASURE) -> DataFrame:
    """``COUNT(*)`` per exact key tuple; nulls form groups, repeated rows all count."""
    return df.groupBy(*keys).agg(F.count("*").alias(alias))


def count_order(measure: str = GOLD_MEASURE, keys: list[str] = GOLD_KEYS) -> list[Column]:
    """Count descending, ties broken by the keys ascending (binary order), nulls last."""
    return [F.desc(measure), *[F.asc_nulls_last(k) for k in keys]]


def order_by_count(df: DataFrame, measure: str = GOLD_MEASURE, keys: list[str] = GOLD_KEYS) -> DataFrame:
    return df.orderBy(*count_order(measure, keys))


def count_records(df: DataFrame, alias: str = "records") -> DataFrame:
    return df.agg(F.count("*").alias(alias))


def sql_aggregate(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run an analyst's predefined Spark SQL with ``{name}`` placeholders bound to DataFrames."""
    return spark.sql(sql, **frames)


def gold_counts(df: DataFrame, keys: list[str] = GOLD_KEYS, alias: str = GOLD_MEASURE) -> DataFrame:
    """The published gold aggregate of a batch: counts per key, sorted."""
    return order_by_count(count_by(df, keys, alias), alias, keys)


def rollup_counts(df: DataFrame, keys: list[str] = GOLD_KEYS, alias: str = GOLD_MEASURE) -> DataFrame:
    """Counts per key prefix with ``level`` = number of keys grouped (0 is the grand total)."""
    n = len(keys)
    return df.rollup(*keys).agg(F.count("*").alias(alias), F.grouping_id().alias("_gid")).select(
        (F.lit(n) - F.bit_count("_gid")).cast("int").alias("level"), *keys, alias
    )


def share_within(df: DataFrame, group: list[str], keys: list[str], count: str = "listings",
                 total: str = "total") -> DataFrame:
    """Count per ``group + keys`` plus the group's total and the share of it.

    The total is a window over the already aggregated rows, one per key combination.
    """
    counted = df.groupBy(*group, *keys).agg(F.count("*").alias(count))
    w = Window.partitionBy(*group)
    return counted.withColumn(total, F.sum(count).over(w)).withColumn(
        "share", F.col(count) / F.col(total)
    )


def rank_within(df: DataFrame, group: list[str], measure: str, top: int) -> DataFrame:
    """Keep rows whose rank (1 + rows with a strictly greater measure) is at most ``top``."""
    w = Window.partitionBy(*group).orderBy(F.desc(measure))
    return df.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def smallest_k(df: DataFrame, group: list[str], value: str, k: int, salt: int = 64) -> DataFrame:
    """Per group, the ``k`` smallest distinct values of ``value`` as a sorted array ``examples``.

    Two ranking passes keep any single task small even when one group holds most rows:
    first per (group, hash bucket of the value), keeping ``k`` per bucket, then per group
    over at most ``k * salt`` survivors.
    """
    distinct = df.select(*group, value).where(F.col(value).isNotNull()).distinct()
    bucket = F.pmod(F.xxhash64(F.col(value)), F.lit(salt))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(value)
    local = distinct.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(value)
    top = local.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    return top.groupBy(*group).agg(F.array_sort(F.collect_list(value)).alias("examples"))


def rolling_counts(df: DataFrame, batches: int, keys: list[str] = GOLD_KEYS, alias: str = GOLD_MEASURE) -> DataFrame:
    """Counts per stamped batch and key, and over the last ``batches`` batches up to it.

    A key has a row for every batch whose window holds it. Its count enters the window with its batch and
    leaves it ``batches`` later, so the sum between two such events is known without copying any batch.
    """
    stamps = batch_sequence(df).select(BATCH_COLUMN, "batch_no")
    counts = stamped(df).groupBy(BATCH_COLUMN, *keys).agg(F.count(F.lit(1)).alias("n")).join(stamps, BATCH_COLUMN)
    none = F.lit(0).cast("long")
    events = F.array(F.struct(F.col("batch_no").alias("at"), F.col("n").alias("change"), F.col("n").alias("own")),
                     F.struct((F.col("batch_no") + batches).alias("at"), (-F.col("n")).alias("change"), none.alias("own")))
    steps = (
        counts.select(*keys, F.inline(events)).groupBy(*keys, "at").agg(F.sum("change").alias("change"), F.sum("own").alias("own"))
    )
    order = Window.partitionBy(*keys).orderBy("at")
    until = F.coalesce(F.lead("at").over(order) - 1, F.col("at"))  # the last event of a key leaves nothing
    spans = steps.withColumn("total", F.sum("change").over(order)).withColumn("until", until).where("total > 0")
    rows = spans.withColumn("batch_no", F.explode(F.sequence("at", "until")))
    size = F.least("batch_no", F.lit(batches)).cast("long")
    return rows.join(stamps, "batch_no").select(
        BATCH_COLUMN, *keys, F.when(F.col("batch_no") == F.col("at"), F.col("own")).otherwise(none).alias(alias),
        size.alias("window_batches"), F.col("total").alias("window_total"), (F.col("total") / size).alias("window_mean"))
