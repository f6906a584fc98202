"""Closure risk: will a listing close or vanish by the next batch?

Features come from each listing's history up to a batch (age, renames, type changes,
gaps, current type); the label is whether the next stamped batch shows it closed or
lacks it. A logistic regression is trained on all batches but the newest and scores
the newest batch.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import norm_key
from strata.operators.batches import batch_sequence, batch_versions
from strata.schemas import BATCH_COLUMN as T

NUMERIC = ["age", "appearances", "renames", "type_changes", "missed", "has_phone", "has_site", "has_coords"]


def history_features(history: DataFrame) -> DataFrame:
    """One row per (stamped batch, id) with history features and the next-batch outcome."""
    seq = batch_sequence(history)
    fields = ["name", "brewery_type", "phone", "website_url"]
    v = batch_versions(history, fields).join(seq.select(T, "batch_no"), T)
    coords = history.where(F.col(T).isNotNull()).groupBy(T, "id").agg(
        F.max((F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("int")).alias("has_coords")
    )
    w = Window.partitionBy("id").orderBy("batch_no")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    typ = F.coalesce(F.when(norm_key("brewery_type") != "", norm_key("brewery_type")), F.lit("(blank)"))
    f = v.join(coords, [T, "id"]).select(
        T, "id", "batch_no", typ.alias("type"), "has_coords",
        (F.col("batch_no") - F.min("batch_no").over(w)).alias("age"),
        F.count("*").over(upto).alias("appearances"),
        F.sum((F.lag("name").over(w) != F.col("name")).cast("int")).over(upto).alias("renames"),
        F.sum((F.lag(typ).over(w) != typ).cast("int")).over(upto).alias("type_changes"),
        F.col("phone").isNotNull().cast("int").alias("has_phone"),
        F.col("website_url").isNotNull().cast("int").alias("has_site"),
        F.lead("batch_no").over(w).alias("_next_no"),
        F.lead(typ).over(w).alias("_next_type"),
    ).fillna(0, ["renames", "type_changes"])
    newest = seq.select(F.max("batch_no")).scalar()
    gone = F.col("_next_no").isNull() | (F.col("_next_no") != F.col("batch_no") + 1)
    closed = F.coalesce(F.col("_next_type") == "closed", F.lit(False)) & (F.col("type") != "closed")
    return f.withColumn("missed", F.col("batch_no") - F.col("appearances") - F.min("batch_no").over(
        Window.partitionBy("id")) + 1).withColumn(
        "label", F.when(F.col("batch_no") < newest, (gone | closed).cast("double"))
    ).withColumn("is_newest", F.col("batch_no") == newest)


def build_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="_type_ix", outputCol="_type_oh"),
        VectorAssembler(inputCols=[*NUMERIC, "_type_oh"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(maxIter=25, regParam=0.01, labelCol="label"),
    ])


def train(feats: DataFrame) -> PipelineModel:
    return build_pipeline().fit(feats.where(F.col("label").isNotNull()))


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Adds ``risk`` (probability of closing or vanishing by the next batch)."""
    out = model.transform(feats)
    return out.withColumn("risk", vector_to_array("probability")[1])
