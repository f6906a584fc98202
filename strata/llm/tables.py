"""Small tables next to large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a small table is sent to every executor.
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast when it holds at most ``rows`` rows; else as it is.

    The rows are counted, so the table should be cheap to read, such as a checkpoint.
    """
    return F.broadcast(table) if len(table.limit(rows + 1).select(F.lit(1)).take(rows + 1)) <= rows else table
