"""Snapshots stored as one JSON array per file, read by many tasks at once.

A file is split like any text, at closing braces. Whether a brace closes an element depends on all that
comes before it: how deep the text is nested there, and whether it is inside a string. So every split is
measured first, the sums of these measures tell how each split begins, and then each is cut by itself. Only
what crosses a border between splits is put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"\\.", re.S)
_BATCH_ROWS = 4096


def scan(text: str, inside: int) -> tuple[int, int]:
    """Whether the brace after ``text`` is inside a string, and by how much text and brace change the depth.

    ``inside`` is 1 if the text begins inside a string.
    """
    parts = (_ESCAPED.sub("", text) if "\\" in text else text).split('"')
    bare = "".join(parts[inside::2])
    inside ^= len(parts) - 1 & 1
    return inside, bare.count("{") + bare.count("[") - bare.count("]") - (1 - inside)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: whether its quotes are odd in number, and its change of depth if it begins outside or inside a string."""
    found: dict[tuple[str, int], list[int]] = {}
    for batch in batches:
        for path, block, text in zip(*(column.to_pylist() for column in batch.columns[:3])):
            state = found.setdefault((path, block), [0, 0, 0])
            odd = state[0]
            for start in (0, 1):
                inside, change = scan(text, odd ^ start)
                state[1 + start] += change
                state[0] = inside ^ start
    rows = [(*split, *state) for split, state in found.items()]
    names = ["path", "block", "odd", "outside", "inside"]
    yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
        [("path", pa.string()), *[(name, pa.int64()) for name in names[1:]]]))


_PIECES = "path string, block bigint, pos bigint, kind string, text string"


def _cut(edges: bool):
    """Cut splits after each top-level object.

    What comes up to the first such end is a split's head, what follows the last one its tail. With ``edges`` only these
    two are returned, else only what lies between.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows, pieces, ends, inside, depth, start, read = None, [], [], 0, 0, 0, 0, 0

        def close(kind: str) -> None:
            if edges == (kind != "whole"):
                rows.append((*at, at[1] + start, kind, "".join(pieces)))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "block", "pos", "kind", "text"])

        for batch in batches:
            for path, block, text, begins_inside, begins_at in zip(*(column.to_pylist() for column in batch.columns)):
                if (path, block) != at:
                    if at:
                        close("tail" if ends else "head")
                    at, pieces, ends, inside, depth, start, read = (path, block), [], 0, begins_inside, begins_at, 0, 0
                inside, change = scan(text, inside)
                depth += change
                read += len(text) + 1
                pieces += [text, "}"]
                if depth == 1 and not inside:
                    close("whole" if ends else "head")
                    pieces, ends, start = [], ends + 1, read
                if len(rows) >= _BATCH_ROWS:
                    yield flush()
                    rows.clear()
        if at:
            close("tail" if ends else "head")
        yield flush()

    return run


def read_array_snapshots(spark: SparkSession, folder: str, prefix: str = "bronze/", pattern: str = "*.json") -> DataFrame:
    """``(snapshot, pos, record)``: every element of every array file in ``folder``, as text.

    ``snapshot`` is ``prefix`` and the file's name; ``pos`` ascends within a file and has gaps. Objects keep their text. What
    a file holds beside whole elements, such as the last record of one that was cut short, is an element too, which no
    JSON parser accepts. A run of elements that aren't objects is read together with the object after it, and all of these
    are written anew, so only their values are kept.
    """
    lines = spark.read.option("lineSep", "}").option("pathGlobFilter", pattern).text(folder).select(
        F.col("_metadata.file_name").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (  # one row per split, as in a file listing
        lines.mapInArrow(_measure, "path string, block bigint, odd bigint, outside bigint, inside bigint")
        .groupBy("path", "block").agg(*[F.sum(c).alias(c) for c in ("odd", "outside", "inside")])
        .withColumn("begins_inside", F.pmod(F.coalesce(F.sum("odd").over(before), F.lit(0)), F.lit(2)))
        .withColumn("change", F.when(F.col("begins_inside") == 1, F.col("inside")).otherwise(F.col("outside")))
        .select("path", "block", "begins_inside", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("begins_at"))
    )
    placed = lines.join(F.broadcast(splits), ["path", "block"]).select("path", "block", "text", "begins_inside", "begins_at")
    # An element that crosses borders is a tail and all heads up to the next tail.
    order = Window.partitionBy("path").orderBy("block", "kind")
    joined = (
        placed.mapInArrow(_cut(edges=True), _PIECES).withColumn("part", F.count_if(F.col("kind") == "tail").over(order))
        .groupBy("path", "part").agg(F.min("pos").alias("pos"), F.array_join(F.sort_array(F.collect_list(F.struct("pos", "text")))["text"], "").alias("text"))
        .withColumn("last", F.max("part").over(Window.partitionBy("path")) == F.col("part"))
    )
    whole = placed.mapInArrow(_cut(edges=False), _PIECES).select("path", "pos", F.regexp_replace("text", r"^\s*,", "").alias("text"))
    opened = F.regexp_replace("text", F.when(F.col("part") == 0, F.lit(r"^\s*\[")).otherwise(F.lit(r"^\s*,")), F.lit(""))
    # After the last text of a file there is no brace.
    closed = F.when(F.col("last"), F.regexp_replace(opened, r"\s*\]?\s*\}$", "")).otherwise(opened)
    text = F.regexp_replace("text", r"^\s+|\s+$", "")
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    records = (
        F.when(text == "", F.array().cast("array<string>")).when(text.startswith("{"), F.array(text))
        .otherwise(F.coalesce(F.transform(values, lambda v: F.to_json(v)), F.array(text)))
    )
    found = whole.unionByName(joined.select("path", "pos", closed.alias("text")))
    return found.select("path", "pos", F.posexplode(records).alias("i", "record")).select(
        F.concat(F.lit(prefix), "path").alias("snapshot"), (F.col("pos") + F.col("i")).alias("pos"), "record")
