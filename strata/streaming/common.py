"""Stream sources, sinks and runners shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<folder>/<name>.parquet``, which may be one file or a folder of part files.

    The schema is taken from the data once, so the stream never infers it per batch. The
    path's last character is written as a one-character glob so the file source accepts
    both layouts.
    """
    path = f"{folder.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(df: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now through ``batch_fn`` and stop."""
    q = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def committed_epochs(spark: SparkSession, root: str, epoch: int | str = "*") -> list[str]:
    """Folders of finished writes under ``root``: at most one per micro-batch."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/epoch={epoch}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return [f.getPath().getParent().toString() for f in found or []]


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write one micro-batch's output below ``<root>/epoch=<n>`` unless that was done already.

    Each try has a folder of its own, and :func:`read_epochs` skips those that a failure cut short.
    """
    if not committed_epochs(df.sparkSession, root, epoch):
        df.write.parquet(f"{root}/epoch={epoch}/{uuid.uuid4().hex}")


def read_epochs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The output of all finished micro-batches; ``schema`` may end with ``epoch``, their number."""
    paths = committed_epochs(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def latest_per_key(log: DataFrame, keys: list[str], order: str = "epoch") -> DataFrame:
    """Rows of an upsert log: per key, the row from the latest epoch."""
    rest = [c for c in log.columns if c not in keys and c != order]
    return log.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in rest]
    )
