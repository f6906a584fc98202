"""The operators of this package applied to whole tables: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import alignment, bpe, exact_dedup, language_model, languages, manifest, mixing, neighbours, sharding, simhash, toxicity
from strata.session import read_table


def _fold(folds: int) -> Column:
    """Which fold a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again and return checksums of both."""
    found = read_table(spark, folder, "documents").select("doc_id", bpe.Tokenizer(spark).round_trip("text").alias("found"))
    return found.select("doc_id", "found.*").select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its fingerprint and the group of near duplicates it is in."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards of near-equal bytes; ``slot`` is the place within the shard.

    ``grown_shard`` is for layouts in which the id alone decides, and null here.
    """
    return sharding.shard_documents(read_table(spark, folder, "documents"), 16).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from six of seven folds."""
    scored = language_model.score_texts(read_table(spark, folder, "documents"), _fold(7) != 2)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str):
    """A toxicity model learnt from the labels of four of five folds."""
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0)
    return toxicity.train_toxicity(docs, labels.select("doc_id", "toxic"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = alignment.align_texts(read_table(spark, folder, "documents"))
    return alignment.with_link_counts(
        aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", groups, "links"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, and whether each proof notices a changed text.

    For a fifth of the ids the text is put into lower case after the manifest was made: the proof then leads to another root,
    unless the text has no capital A-Z.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(_fold(5) == 0, manifest.leaf_digest(*[F.col(c) for c in columns[:-1]], lower))
    found = manifest.dataset_manifest(read_table(spark, folder, "documents"), columns, carry={"changed": changed})
    folded = found.withColumn("folded_root", manifest.fold(F.coalesce("changed", "leaf"), F.col("path")))
    return folded.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three of four folds."""
    docs = read_table(spark, folder, "documents")
    models = languages.train_languages(docs.where(_fold(4) != 2))
    found = languages.identify_languages(docs, models).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")
