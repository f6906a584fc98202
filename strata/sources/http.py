"""HTTP sources: paged JSON APIs and tables of endpoint URLs, fetched on executors.

A *fetcher* turns a DataFrame of requests (``url`` plus any other columns) into the same
rows with ``status``, ``body`` and ``error`` added. :func:`http_fetcher` does real GETs,
a few at a time in each task; any other fetcher with the same contract (for
instance one answering from recorded responses) can be passed instead, so paging and
error handling never depend on the network.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.records import page_elements, page_is_end
from strata.session import shared_dir

Fetcher = Callable[[DataFrame], DataFrame]
RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]
_HELD = 1024  # responses that a task holds before it passes them on


def fetcher(answer: Callable[[Any], tuple[int, str | None]], in_flight: int = 8) -> Fetcher:
    """A fetcher that asks ``answer`` for the status and body of every request, on the executors.

    ``answer`` gets a request with its columns as attributes. Each task has up to ``in_flight`` requests
    open at a time, and rows keep their order. Failures become data (``error``), never exceptions.
    """

    def one(request: Any) -> tuple[int | None, str | None, str | None]:
        try:
            status, body = answer(request)
            return status, body, None if 200 <= status < 300 else f"HTTP {status}"
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"

    def run(batches):
        import pandas as pd

        with ThreadPoolExecutor(in_flight) as pool:
            for batch in batches:
                for lo in range(0, len(batch), _HELD):
                    some = batch.iloc[lo:lo + _HELD]
                    status, body, error = zip(*pool.map(one, some.itertuples(index=False)))
                    yield some.assign(status=pd.array(status, dtype="Int32"), body=body, error=error)

    return lambda df: df.mapInPandas(run, T.StructType(df.schema.fields + RESPONSE_FIELDS))


def http_fetcher(timeout: float = 30.0, headers: dict | None = None, open_url: Callable | None = None,
                 in_flight: int = 8) -> Fetcher:
    """GET every ``url``; see :func:`fetcher`.

    ``open_url(request, timeout=...)`` answers a request; by default ``urllib`` does.
    """
    hdrs = dict(headers or {"Accept": "application/json"})

    def answer(row: Any) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request

        try:
            with (open_url or urllib.request.urlopen)(urllib.request.Request(row.url, headers=hdrs), timeout=timeout) as found:
                return int(found.status), found.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return int(e.code), e.read().decode("utf-8", errors="replace") if e.fp else None

    return fetcher(answer, in_flight)


def fetch_json(requests: DataFrame, fetcher: Fetcher | None = None) -> DataFrame:
    """Fetch one JSON endpoint per row of ``requests`` (which must have ``url``)."""
    return (fetcher or http_fetcher())(requests)


class PagingError(RuntimeError):
    """A page before the end of paging failed or was not a JSON array."""


def page_apis(apis: DataFrame, staging: str, fetcher: Fetcher | None = None, per_page: int = 50,
              wave: int = 64) -> tuple[DataFrame, DataFrame]:
    """Page through many APIs at once: pages 1, 2, ... of each, up to its first page without records.

    ``apis`` has one row per ``api`` with its ``url``, in which ``{page}`` and ``{per_page}`` are filled in.
    A wave asks every API that is still open for its next pages and writes them to ``staging``, a new
    folder, before they are inspected. So no page is fetched twice, and the number of jobs depends
    on the longest crawl alone.

    Returns the pages before each stop as ``(api, page, body)``, and one row per API with its ``stop_page``,
    the ``outcome`` and the stopping page's ``status`` and ``error``. The outcome is 'complete' where the
    page is ``[]``, empty or JSON null, and 'failed' where it could not be fetched or is no JSON array.
    """
    spark = apis.sparkSession
    shared_dir(spark)
    tasks = spark.sparkContext.defaultParallelism
    is_end = F.coalesce((F.col("status") == 200) & page_is_end("body"), F.lit(False))
    is_page = F.coalesce((F.col("status") == 200) & page_elements("body").isNotNull(), F.lit(False))
    outcome = F.when(is_end, "complete").when(~is_page, "failed")
    waiting, stops = apis.select("api", "url").checkpoint(), None
    for lo in count(1, wave):
        asked = waiting.select("api", "url", F.explode(F.sequence(F.lit(lo), F.lit(lo + wave - 1))).alias("page"))
        filled = F.replace(F.replace("url", F.lit("{page}"), F.col("page").cast("string")), F.lit("{per_page}"), F.lit(str(per_page)))
        path = f"{staging}/wave={lo}"
        (fetcher or http_fetcher())(asked.withColumn("url", filled).repartition(tasks, "api", "page")).select(
            "api", "page", "url", "status", "body", "error").write.parquet(path)
        found = (
            spark.read.parquet(path).withColumn("outcome", outcome).where("outcome IS NOT NULL")
            .groupBy("api").agg(F.min(F.struct(F.col("page").alias("stop_page"), "outcome", "status", "error")).alias("stop"))
            .select("api", "stop.*")
        )
        stops = (found if stops is None else stops.unionByName(found)).checkpoint()
        waiting = waiting.join(stops, "api", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    pages = spark.read.parquet(staging).join(stops.select("api", "stop_page"), "api").where(F.col("page") < F.col("stop_page"))
    return pages.select("api", "page", "body"), stops


def read_paged_api(spark: SparkSession, url_template: str, staging: str, fetcher: Fetcher | None = None,
                   per_page: int = 50, wave: int = 64) -> DataFrame:
    """``(page, body)`` of one API's pages up to its end; see :func:`page_apis`.

    A page that fails before the end raises :class:`PagingError` as soon as its wave is in.
    """
    pages, stops = page_apis(spark.createDataFrame([(1, url_template)], "api int, url string"), staging, fetcher, per_page, wave)
    stop = stops.first()
    if stop["outcome"] == "failed":
        raise PagingError(f"page {stop['stop_page']} failed before the end of paging: {stop['status']} {stop['error']}")
    return pages.select("page", "body")


def concat_pages(pages: DataFrame) -> DataFrame:
    """All records of the pages, duplicates kept: ``pos`` and ``record`` in place of the body."""
    kept = [c for c in pages.columns if c != "body"]
    return pages.select(*kept, F.posexplode(page_elements("body")).alias("pos", "_e")).select(
        *kept, F.col("pos").cast("int").alias("pos"), F.to_json("_e").alias("record")
    )
