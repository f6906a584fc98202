"""Approximate nearest neighbours by inner product, over several shifted Hilbert curves."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

CURVES = 4
#: Each curve orders vectors by their projection on so many directions, with so many bits for each.
DIRECTIONS, BITS = 8, 7
#: Vectors of one stretch of a curve that are compared at once.
STRETCH = 2048
#: Vectors whose true neighbours are looked up in all rows to measure how wide the windows have to be.
PROBES = 256
RECALL = 0.97


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on a Hilbert curve of integer cells ``(points, dimensions)`` below ``2**bits``.

    Goes through the bits from the highest on. In each step a cell's corner is replaced by its
    place in Gray code, and the axes of what is left are flipped and swapped as the curve turns.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        high, below = 1 << bit, (1 << bit) - 1
        for axis in range(len(x)):
            swap = np.where(x[axis] & high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(x[axis] & high, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> bit & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _curve_keys(curve: int):
    """Positions of a batch of vectors on one curve: its own directions, and a shift of its own.

    ``fine`` is the position on a second curve inside the cell, which keeps near copies in order.
    """

    @F.arrow_udf("struct<key: bigint, fine: bigint>")
    def keys(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        draw = np.random.default_rng(1000 + curve)
        directions = np.linalg.qr(draw.normal(size=(max(x.shape[1], DIRECTIONS), DIRECTIONS)))[0][:x.shape[1]]
        shift = draw.uniform(-0.5, 0.5, DIRECTIONS) / 4
        # The length is set aside; a projection then lies within a few times 1 / sqrt(dimensions).
        place = x / np.linalg.norm(x, axis=1, keepdims=True) @ directions * math.sqrt(x.shape[1]) / 6 + 0.5 + shift
        place = np.clip(place, 0, 1 - 1e-9) * (1 << BITS)
        cells = place.astype(np.int64)
        inside = ((place - cells) * (1 << BITS)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(hilbert_keys(c, BITS)) for c in (cells, inside)], ["key", "fine"])

    return keys


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _top(queries: np.ndarray, vectors: np.ndarray, items: np.ndarray, most: int) -> pa.Array:
    """For each query the ``most`` vectors with the largest inner product, ties to smaller items.

    Its negative is the cost, so that results sort from the best on.
    """
    scores = queries @ vectors.T
    most = min(most, scores.shape[1])
    kept = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    least = np.take_along_axis(scores, kept, 1).min(axis=1, keepdims=True)
    for row in np.flatnonzero((scores >= least).sum(axis=1) > most):
        kept[row] = np.lexsort((items, -scores[row]))[:most]
    # Summed anew for each pair, so that a pair met on two curves has the same score on both.
    exact = (queries[:, None, :] * vectors[kept]).sum(axis=2)
    found = pa.StructArray.from_arrays([pa.array(-exact.ravel()), pa.array(items[kept].ravel())], ["cost", "item"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(queries) + 1) * most, pa.int32()), found)


_FOUND = "query bigint, found array<struct<cost: double, item: bigint>>"


def _search(most: int):
    """Search sorted stretches ``(stretch, asks, item, vector)``: first the vectors, then the queries sent there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, vectors, items = None, [], []
        for batch in batches:
            place, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            item, vector = batch.column(2).to_numpy(), _matrix(batch.column(3))
            for part in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place)) + 1):
                if len(part) and place[part[0]] != at:
                    at, vectors, items = place[part[0]], [], []
                held, asking = part[~asks[part]], part[asks[part]]
                vectors.append(vector[held])
                items.append(item[held])
                if len(asking):
                    vectors, items = [np.concatenate(vectors)], [np.concatenate(items)]
                for some in np.array_split(asking, math.ceil(len(asking) / 256)) if len(asking) and len(items[0]) else []:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(item[some]), _top(vector[some], vectors[0], items[0], most)], ["query", "found"])

    return run


def _window(ordered: DataFrame, probes: DataFrame, most: int) -> int:
    """How many stretches to either side hold ``RECALL`` of the probes' true neighbours on some curve."""
    known = probes.toPandas()
    queries, names = np.array(known["vector"].tolist(), np.float64), known["item"].to_numpy()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _top(queries, _matrix(batch.column(1)), batch.column(0).to_numpy(), most)
                yield pa.RecordBatch.from_arrays([pa.array(names), found], ["query", "found"])

    true = _merged(ordered.where("curve = 0").select("item", "vector").mapInArrow(scan, _FOUND), most)
    pairs = true.select("query", F.explode("found.item").alias("item")).checkpoint()  # at most PROBES * most rows
    places = ordered.select("curve", "stretch", "item")
    far = (
        places.join(F.broadcast(pairs), "item")
        .join(F.broadcast(places.join(F.broadcast(probes.select("item")), "item")
                          .select("curve", F.col("item").alias("query"), F.col("stretch").alias("own"))), ["curve", "query"])
        .groupBy("query", "item").agg(F.min(F.abs(F.col("stretch") - F.col("own"))).alias("steps"))
    )
    return int(far.agg(F.percentile_approx("steps", RECALL, 100_000)).first()[0] or 0)


def _merged(found: DataFrame, most: int) -> DataFrame:
    """The best of all that was found for a query, each item once: least cost first, then smallest item."""
    every = found.groupBy("query").agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found"))
    once = F.filter("found", lambda f, i: (i == 0) | (f != F.get("found", i - 1)))
    return every.select("query", F.slice(once, 1, most).alias("found"))


def nearest_neighbours(table: DataFrame, is_query: Column, most: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: for each row with ``is_query`` the ``most`` nearest other rows.

    Nearness is the inner product in double precision, ties go to the smaller id. Vectors that
    are null, zero, of another length than most, or hold null or non-finite components take no
    part. Equal vectors are searched for once and share the result, so ids must be whole numbers.

    Distinct vectors are put in order along several Hilbert curves and cut into stretches. A query
    is compared with the vectors of its own stretch and of those around it on every curve. How
    far around is measured: true neighbours of a bounded set of probes must lie within reach.
    """
    spark = table.sparkSession
    shared_dir(spark)
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("asks")).where(_usable(F.col("vector")))
    length = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    rows = rows.where((F.size("vector") == length) & F.col("id").isNotNull())
    distinct = rows.groupBy("vector").agg(F.min("id").alias("item"), F.bool_or("asks").alias("asks")).checkpoint()
    members = rows.join(distinct.select("vector", "item"), "vector").select("id", "asks", "item").distinct().checkpoint()

    stretches = CURVES * math.ceil(max(distinct.count(), 1) / STRETCH)
    keys = F.array(*[F.struct(F.lit(c).alias("curve"), _curve_keys(c)("vector").alias("at")) for c in range(CURVES)])
    ordered = (
        distinct.withColumn("place", F.explode(keys)).select("place.curve", "place.at.*", "item", "vector", "asks")
        # By item at last, so that a large group with equal keys is cut as well.
        .repartitionByRange(stretches, "curve", "key", "fine", "item").withColumn("stretch", F.spark_partition_id()).checkpoint()
    )
    asking = ordered.where("asks")
    probes = distinct.where("asks").orderBy(F.xxhash64("item")).limit(PROBES).select("item", "vector").checkpoint()
    reach = _window(ordered, probes, most + 1)

    def at(stretch: Column) -> Column:
        return F.col("curve") * F.lit(1 << 40) + stretch

    sent = asking.select("curve", "item", "vector", F.explode(F.sequence(F.col("stretch") - reach, F.col("stretch") + reach)).alias("to"))
    meet = ordered.select(at(F.col("stretch")).alias("at"), F.lit(False).alias("asks"), "item", "vector").unionByName(
        sent.select(at(F.col("to")).alias("at"), F.lit(True).alias("asks"), "item", "vector"))
    found = _merged(meet.repartition("at").sortWithinPartitions("at", "asks").mapInArrow(_search(most + 1), _FOUND), most + 1)

    # From distinct vectors back to rows: of equal vectors only the smallest ids can be among the nearest.
    place = F.row_number().over(Window.partitionBy("item").orderBy("id"))
    copies = members.select("item", "id", place.alias("place")).where(F.col("place") <= most + 1).select("item", "id")
    near = (
        found.select("query", F.explode("found").alias("f")).select("query", "f.*").join(copies, "item")
        .select("query", F.array(F.struct("cost", F.col("id").alias("item"))).alias("found"))
    )
    answers = _merged(near, most + 1).join(members.where("asks").select(F.col("id").alias("query_id"), F.col("item").alias("query")), "query")
    others = F.slice(F.filter("found", lambda f: f["item"] != F.col("query_id")), 1, most)
    return answers.select("query_id", F.posexplode(others).alias("place", "f")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("f.item").alias("id"), (-F.col("f.cost")).alias("score"))
