"""Stream of roster responses: hourly availability in event time, tolerating late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.envelopes import parse_envelope
from strata.session import run_dir
from strata.streaming.common import latest_per_key, read_epochs, run_available, table_stream, write_epoch


def hourly_availability(responses: DataFrame, lateness: str = "3 days") -> DataFrame:
    parsed = parse_envelope(responses)
    return (
        parsed.withWatermark("requested_at", lateness)
        .groupBy(F.window("requested_at", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if((F.col("status") != 200) | ~F.col("ok")).alias("failures"),
            F.coalesce(F.sum(F.when(F.col("ok"), F.col("list_length"))), F.lit(0)).cast("bigint").alias("people"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "requests", "failures", "people")
    )


def stream_crew_hourly(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Update mode emits every changed window; the newest emission per window is its value."""
    root = run_dir(spark, "stream_crew_hourly")
    hourly = hourly_availability(table_stream(spark, folder, "crew_responses", max_files_per_trigger))

    def batch(df: DataFrame, epoch: int) -> None:
        write_epoch(df, f"{root}/updates", epoch)

    run_available(hourly, f"{root}/checkpoint", batch, output_mode="update")
    log = read_epochs(spark, f"{root}/updates", "window_start timestamp, window_end timestamp, requests bigint, "
                        "failures bigint, people bigint, epoch bigint")
    return latest_per_key(log, ["window_start"], order="epoch").select("window_start", "window_end", "requests", "failures", "people")
