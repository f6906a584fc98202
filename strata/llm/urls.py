"""URL filter: rules for hosts and paths, and a trained judge for what no rule covers."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)://([^/?#]*)([^?#]*)"

Rule = tuple[str, str, str]  # host, path, verdict


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else null.

    A rule holds for its host and all subdomains, for paths that start with its own.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _ngrams(text: Column, kind: str, size: int) -> Column:
    """Character n-grams of ``text`` between bars, marked with ``kind``."""
    letters = F.split(F.concat(F.lit("|"), text, F.lit("|")), "")
    starts = F.greatest(F.size(letters) - size + 1, F.lit(0))
    shifted = F.arrays_zip(*[F.slice(letters, F.lit(i + 1), starts).alias(f"c{i}") for i in range(size)])
    return F.transform(shifted, lambda z: F.concat(F.lit(kind), *[z[f"c{i}"] for i in range(size)]))


def with_url_features(urls: DataFrame, url_column: str = "url", sizes: tuple[int, ...] = (3, 4)) -> DataFrame:
    """Add ``ngrams``: character n-grams of host and path, kept apart. Digits all count as 0."""
    host, path = (F.regexp_replace(part(F.col(url_column)), r"\d+", "0") for part in (url_host, url_path))
    return urls.withColumn("ngrams", F.concat(*[_ngrams(host, "h", n) for n in sizes], *[_ngrams(path, "p", n) for n in sizes]))


def train_url_judge(labelled: DataFrame, url_column: str = "url", label_column: str = "blocked",
                    features: int = 1 << 14, regularisation: float = 0.01) -> PipelineModel:
    """A logistic regression on hashed n-grams, from a small table of URLs labelled 1 (block) or 0."""
    rows = with_url_features(labelled.where(F.col(label_column).isNotNull()), url_column)
    judge = LogisticRegression(featuresCol="features", labelCol="label", regParam=regularisation, probabilityCol="chance",
                               rawPredictionCol="raw", predictionCol="blocked", fitIntercept=False)
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True)
    path = run_dir(labelled.sparkSession, "url-judge")
    Pipeline(stages=[hashing, judge]).fit(
        rows.select("ngrams", F.col(label_column).cast("double").alias("label")).coalesce(1)).save(path)
    # A model that was just fitted holds its training summary, and with it the session, which can't be sent to executors.
    return PipelineModel.load(path)


def judge_urls(pages: DataFrame, judge: PipelineModel, rules: list[Rule], id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest fitting rule decides; where none fits, ``rule`` is null and the trained judge
    decides. A null URL, or one without ``://``, has an empty host and path and goes to the judge.
    """
    url = F.col("url")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    rows = rows.select("id", url_host(url).alias("host"), url_path(url).alias("path"), "url")
    found = with_url_features(rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    judged = F.when(F.col("blocked") == 1, F.lit("block")).otherwise(F.lit("allow"))
    return judge.transform(found).select(
        "id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", judged).alias("verdict"))
