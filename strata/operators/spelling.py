"""One spelling per value: white space trimmed, and case variants replaced by the most frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import null_if_empty, unicode_trim


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove white space around the values of ``columns``; what is left empty becomes null."""
    return df.withColumns({c: null_if_empty(unicode_trim(c)) for c in columns})


def rare_spellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value, spelling)`` for each value that has a more frequent spelling in its column.

    Spellings are the same value if they are equal when lower-cased. Ties go to the smallest in binary order.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    # Rows that agree in all columns are counted before they are taken apart.
    counts = df.groupBy(*columns).count().select("count", values.alias("v")).where("v.value IS NOT NULL")
    counts = counts.groupBy("v.column", "v.value").agg(F.sum("count").alias("rows"))
    best = counts.groupBy("column", F.lower("value").alias("lower")).agg(
        F.min(F.struct(-F.col("rows"), F.col("value"))).alias("best"), F.count(F.lit(1)).alias("spellings"))
    several = best.where("spellings > 1").select(F.col("column").alias("c"), "lower", F.col("best.value").alias("spelling"))
    same = (F.col("column") == F.col("c")) & (F.lower("value") == F.col("lower"))
    return counts.join(several, same).where("value != spelling").select("column", "value", "spelling")


def respell(df: DataFrame, columns: list[str]) -> DataFrame:
    """Give each value of ``columns`` the spelling that most rows have; rows and other columns stay as they are.

    Only the rarer spellings are joined, which are few beside the rows.
    """
    rare = rare_spellings(df, columns).checkpoint()
    out = df
    for c in columns:
        own = rare.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        out = out.join(own, F.col(c) == F.col("_value"), "left").withColumn(c, F.coalesce("_spelling", c)).drop("_value", "_spelling")
    return out
