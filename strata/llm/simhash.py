"""Near duplicates by SimHash: fingerprints of word shingles, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SLICE_SHINGLES = 1 << 16
#: Fingerprints that share a tree; larger shards are split by finer masks.
SHARD_SIZE = 2048


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text; see :func:`fingerprints`."""
    found = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(islice(found, i, None) for i in range(words)))) if len(found) > words else iter([b" ".join(found)])
    ones, total = np.zeros(64, np.int64), 0
    # Slice by slice, as the bits of a whole long text would take many times its size.
    while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, SLICE_SHINGLES), repeat(SEED)), "<u8")):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` for every row of ``docs``.

    Words are lower-cased (A-Z) and joined by spaces into overlapping shingles, repeats
    included; a shorter text is one shingle and a text without words has fingerprint 0.
    A bit is set when more than half of the shingles' XXH64 values have it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, words) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fingerprint"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, fingerprint bigint")


class BKTree:
    """Fingerprints in a tree whose edges carry the number of bits in which child and parent differ."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.edges: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        self.values.append(value)
        self.edges.append({})
        while node != new:
            node = self.edges[node].setdefault((value ^ self.values[node]).bit_count(), new)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Positions of all values within ``radius`` bits, following only edges that can lead to one."""
        queue = [0] if self.values else []
        while queue:
            node = queue.pop()
            bits = (value ^ self.values[node]).bit_count()
            if bits <= radius:
                yield node
            edges = self.edges[node]
            if len(edges) <= 2 * radius:
                queue += [child for k, child in edges.items() if -radius <= k - bits <= radius]
            else:
                queue += [edges[k] for k in range(bits - radius, bits + radius + 1) if k in edges]


def spanning_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links within ``radius`` bits that join different groups of ``values``: fewer than there are values."""
    tree, group = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, value in enumerate(values):
        for j in tree.near(value, radius):
            if (a := root(i)) != (b := root(j)):
                group[a] = b
                yield value, values[j]
        tree.add(value)


def shard_masks(radius: int, free: int = (1 << 64) - 1) -> list[int]:
    """Masks of which at least one keeps clear of any ``radius`` differing bits among the ``free`` ones.

    The free bits fall into ``radius + 3`` blocks and a mask covers all but ``radius`` of
    them, so two fingerprints within the radius agree under some mask.
    """
    bits = [1 << b for b in range(64) if free >> b & 1]
    edges = np.linspace(0, len(bits), radius + 4).astype(int).tolist()
    blocks = [sum(bits[a:b]) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(blocks, 3)]


def _signed(masks: list[int]) -> Column:
    return F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])


def fingerprint_links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints reachable in steps of ``radius`` bits.

    ``distinct`` holds each ``fingerprint`` once. Those that agree under a mask form a shard
    with its own tree; a fingerprint is looked up only in the shards that can hold a partner.
    A shard of more than ``SHARD_SIZE`` is split by masks over the bits in which its members can
    still differ. For a radius of 2 at most 11 bits are left then, so no tree exceeds 2048 fingerprints.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for values in batch.column(0).to_pylist()
                     for link in spanning_links([v & 0xFFFFFFFFFFFFFFFF for v in values], radius)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    masks = shard_masks(radius)
    keyed = distinct.select("fingerprint", F.posexplode(_signed(masks)).alias("table", "mask")).select(
        "fingerprint", "table", F.expr("fingerprint & mask").alias("shard"))
    large = keyed.groupBy("table", "shard").count().where(F.col("count") > SHARD_SIZE).select("table", "shard").checkpoint()
    if not large.isEmpty():
        finer = F.array(*[_signed(shard_masks(radius, ~mask & (1 << 64) - 1)) for mask in masks])
        split = (
            keyed.join(large, ["table", "shard"], "left_semi")
            .select("fingerprint", "table", "shard", F.posexplode(F.get(finer, F.col("table"))).alias("part", "mask"))
            # Both masks together leave so few bits free that a part has a largest possible size.
            .select("fingerprint", (F.col("table") * len(masks) + F.col("part") + len(masks)).alias("table"),
                    F.expr("shard | fingerprint & mask").alias("shard"))
        )
        keyed = keyed.join(large, ["table", "shard"], "left_anti").unionByName(split)
    shards = keyed.groupBy("table", "shard").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return shards.select("members").mapInArrow(run, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Null and empty texts have fingerprint 0 and are linked like any other.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, id_column, text_column, words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    members = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = grouped.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(names, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id. Columns stay as they are.

    An id names one document, so rows that repeat an id stay or go together. Rows without an
    id can't be told apart and stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, words, radius)
    lost = (
        groups.where("id IS NOT NULL").groupBy("id")
        .agg(F.bool_or(F.col("id") == F.col("component_id")).alias("stays")).where("NOT stays")
    )
    return docs.join(lost, docs[id_column] == lost["id"], "left_anti")
