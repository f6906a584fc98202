"""Predict a listing's type from its name and place.

Words and word pairs of the normalised name, plus the country, are hashed into sparse
count vectors (no vocabulary pass over the data) and fed to a multinomial logistic
regression. Training and
scoring are distributed Spark ML stages; the fitted pipeline is saved for reuse.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import norm_key, norm_text

FEATURE_BITS = 14


def labelled(df: DataFrame) -> DataFrame:
    """Adds ``label_text``: the type trimmed and lower-cased; '' becomes null."""
    lab = norm_key("brewery_type")
    return df.withColumn("label_text", F.when(lab != "", lab))


def features(df: DataFrame) -> DataFrame:
    return df.withColumn("_name", F.coalesce(norm_text("name"), F.lit(""))).withColumn(
        "_ctx", F.array(F.concat(F.lit("country="), F.coalesce(norm_key("country"), F.lit(""))))
    )


def build_pipeline(max_iter: int = 60, reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip"),
        RegexTokenizer(inputCol="_name", outputCol="_words", pattern=r"\s+", minTokenLength=1),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf_w", numFeatures=1 << FEATURE_BITS),
        HashingTF(inputCol="_pairs", outputCol="_tf_p", numFeatures=1 << FEATURE_BITS),
        HashingTF(inputCol="_ctx", outputCol="_tf_c", numFeatures=1 << 8),
        VectorAssembler(inputCols=["_tf_w", "_tf_p", "_tf_c"], outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, family="multinomial"),
    ])


def train(training: DataFrame) -> PipelineModel:
    rows = features(labelled(training)).where(F.col("label_text").isNotNull())
    return build_pipeline().fit(rows)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_type`` (one of the training labels)."""
    indexer, scoring = model.stages[0], PipelineModel(stages=model.stages[1:])
    scored = scoring.transform(features(df))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    return back.transform(scored)


def accuracy(scored: DataFrame, actual: str = "actual_type") -> DataFrame:
    """One row: rows with a known type, correct predictions and accuracy."""
    known = scored.where(F.col(actual).isNotNull())
    return known.agg(
        F.count("*").alias("evaluated"),
        F.count_if(F.col("predicted_type") == F.col(actual)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("evaluated")))
