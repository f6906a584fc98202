"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix, text_slices, word_hashes, word_ranges

#: Feature numbers, and so the largest possible model, are bounded by this power of two.
FEATURE_BITS = 20
#: At most so many labelled documents are learnt from; they are chosen by a hash of their id.
TRAINING_DOCUMENTS = 16_384
#: The task that learns holds at most so many features of them, 4 bytes each; what comes after is not learnt from.
TRAINING_FEATURES = 64_000_000

#: Beginnings of words, in bytes, that are features too: endings vary, stems do not.
STEM_BYTES = (4, 5, 6)

# Lower-cases A-Z and turns every other ASCII character that is neither letter nor digit into a space.
_PLAIN = np.frombuffer(bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()), np.uint8)

_Model = tuple[np.ndarray, np.ndarray, float]


def _features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, and for every feature found the row it is in and its number.

    Features are words and their stems, pairs of neighbours and pairs with one word between them.
    """
    for row, end, data, offsets in text_slices(texts):
        data = _PLAIN[data]
        starts, ends, counts = word_ranges(data, offsets)
        words = word_hashes(data, starts, ends)
        place = np.repeat(np.arange(row, end), counts)
        rows, hashes = [place], [words]
        for stem in STEM_BYTES:
            longer = ends - starts > stem
            rows.append(place[longer])
            hashes.append(word_hashes(data, starts[longer], starts[longer] + stem) + np.uint64(stem))
        for gap in (1, 2):
            together = place[gap:] == place[:-gap]
            rows.append(place[gap:][together])
            hashes.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[together])
        yield row, end, np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


class FTRL:
    """FTRL-proximal: each weight has its own learning rate and is 0 until its evidence exceeds ``l1``."""

    def __init__(self, size: int, alpha: float = 0.3, beta: float = 1.0, l1: float = 2.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        rate = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on a document whose distinct features are ``at``."""
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        grown = np.sqrt(self.n[at] + error * error) - np.sqrt(self.n[at])
        self.z[at] += error - grown / self.alpha * weights
        self.n[at] += error * error


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", documents: int = TRAINING_DOCUMENTS,
                   most_features: int = TRAINING_FEATURES, passes: int = 3) -> _Model:
    """Feature numbers with their weights, and the constant term, learnt from labelled documents.

    ``labels`` holds ids and labels 0 or 1; null ones are left out. At most ``documents`` of them
    are used, and only the first ones that hold ``most_features`` together. Their features are made where
    the texts are, and one task then learns from that bounded sample. Of documents that share an id one is used. Without labels all weights are 0.
    """
    constant = 1 << FEATURE_BITS

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, rows, found in _features(batch.column(2)):
                pairs = np.unique((rows - row) << (FEATURE_BITS + 1) | found)
                ends = np.searchsorted(pairs, np.arange(end - row + 1) << (FEATURE_BITS + 1))
                features = pa.ListArray.from_arrays(ends.astype(np.int32), (pairs & (constant * 2 - 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], batch.column(1)[row:end], features], ["place", "label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FTRL(constant + 1)
        rows, held = [], 0
        for batch in batches:
            for label, features in zip(batch.column(1).to_pylist(), batch.column(2)):
                held += len(features)
                if held <= most_features:
                    rows.append((label, np.append(features.values.to_numpy(), np.int32(constant))))
        for _ in range(passes):
            for label, features in rows:
                model.learn(features, label)
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["feature", "weight"])

    place = F.xxhash64(F.lit("sample"), id_column)
    sample = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(id_column).agg(F.max(label_column).cast("int").alias("label"))
        .select(F.col(id_column).alias("id"), "label", place.alias("place")).orderBy("place").limit(documents)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "id")
    features = texts.select("place", "label", "text").mapInArrow(featurise, "place bigint, label int, features array<int>")
    rows = features.groupBy("place").agg(F.min(F.struct("label", "features")).alias("one")).select("place", "one.*")
    found = rows.repartition(1).sortWithinPartitions("place").mapInArrow(
        learn, "feature bigint, weight double").toPandas()
    weights = dict(zip(found["feature"], found["weight"]))
    bias = float(weights.pop(constant, 0.0))
    return np.array(list(weights), np.int64), np.array(list(weights.values())), bias


def score_toxicity(docs: DataFrame, model: _Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``: the probability that the label is 1.

    The whole text counts and each feature once. A null or empty text gets the score of the
    constant term.
    """
    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(_scorer(model, 1), f"id {kind}, score double")


def _scorer(model: _Model, text_at: int):
    """Append the score of column ``text_at`` to the columns before it."""
    numbers, weights, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS)
        table[numbers] = weights
        for batch in batches:
            total = np.full(len(batch), bias)
            for _, _, rows, found in _features(batch.column(text_at)):
                known = table[found] != 0
                pairs = np.unique(rows[known] << FEATURE_BITS | found[known])
                np.add.at(total, pairs >> FEATURE_BITS, table[pairs & ((1 << FEATURE_BITS) - 1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], ["id", "score"])

    return run


def drop_toxic(docs: DataFrame, model: _Model, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; columns stay as they are."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, texts], ["id", "text"])
        return next(_scorer(model, 1)(iter([batch]))).column(1)

    return docs.where(score(F.col(text_column)) < threshold)
