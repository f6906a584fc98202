"""Batch stamps: stamping, choosing the newest batch, ordering batches, one version per id.

A silver batch is the set of rows sharing one ``execution_time`` text stamp. Stamps sort
as text. Rows with a null stamp (written before stamps existed) belong to no batch for
change tracking, and never to the newest batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.schemas import BATCH_COLUMN, TRACKED_FIELDS


def stamp_batch(df: DataFrame, run_ts: str, col: str = BATCH_COLUMN) -> DataFrame:
    """Give every row the same text stamp, replacing any column of that name."""
    return df.withColumn(col, F.lit(run_ts))


def ensure_batch_column(df: DataFrame, run_ts: str, col: str = BATCH_COLUMN) -> DataFrame:
    """Stamp only when the column is absent; existing nulls stay null."""
    return df if col in df.columns else stamp_batch(df, run_ts, col)


def max_batch(df: DataFrame, col: str = BATCH_COLUMN) -> DataFrame:
    """One row: the greatest non-null stamp (null when there is none)."""
    return df.agg(F.max(col).alias(col))


def latest_stamp(df: DataFrame, col: str = BATCH_COLUMN) -> Column:
    """The greatest stamp as a scalar subquery, so it stays inside the query plan."""
    return df.select(col).agg(F.max(col)).scalar()


def latest_batch(df: DataFrame, col: str = BATCH_COLUMN) -> DataFrame:
    """All rows whose stamp equals the global maximum; repeats kept, null stamps never match.

    The maximum is a scalar subquery, so the comparison is pushed to the Parquet scan
    (and prunes partitions when the history is partitioned by batch).
    """
    return df.where(F.col(col) == latest_stamp(df, col))


def stamped(df: DataFrame, col: str = BATCH_COLUMN) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def batch_sequence(df: DataFrame, col: str = BATCH_COLUMN) -> DataFrame:
    """One row per non-null stamp: ``batch_no`` (1-based), ``previous_batch``, ``next_batch``.

    The input is reduced to distinct stamps first (one per batch, a few hundred a year),
    so ordering them on one partition is cheap. Joins against it are left to adaptive
    execution, which broadcasts it after measuring its size.
    """
    w = Window.orderBy(col)
    return (
        stamped(df.select(col), col)
        .distinct()
        .select(
            col,
            F.row_number().over(w).alias("batch_no"),
            F.lag(col).over(w).alias("previous_batch"),
            F.lead(col).over(w).alias("next_batch"),
        )
    )


def batch_versions(df: DataFrame, fields: list[str] = TRACKED_FIELDS, col: str = BATCH_COLUMN) -> DataFrame:
    """One version per (stamped batch, id): the row smallest in binary order over ``fields``.

    Struct comparison is field by field, binary for strings, nulls first.
    """
    return (
        stamped(df, col)
        .groupBy(col, "id")
        .agg(F.min(F.struct(*fields)).alias("_v"))
        .select(col, "id", "_v.*")
    )


def first_row_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Per key, the row smallest in binary order over ``order`` (default: all columns)."""
    order = order or df.columns
    return df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_r")).select("_r.*")


def newest_values(df: DataFrame, col: str, k: int, rank: str = "_rank") -> DataFrame:
    """The ``k`` greatest distinct non-null values of ``col`` with their rank (1 = greatest).

    The result has at most ``k`` rows by construction, so it is marked for broadcast;
    joining it back selects the rows of those values in one pass over the input.
    """
    top = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(F.desc(col)).limit(k)
    return F.broadcast(top.select(col, F.row_number().over(Window.orderBy(F.desc(col))).alias(rank)))
