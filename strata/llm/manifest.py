"""Merkle manifest of a dataset: a digest of everything, and for each row a proof that it is in there.

Rows are leaves, ordered within their group. Every ``FAN`` neighbours are hashed into one node, and so
on up to one node per group; the groups' nodes are hashed in the same way up to the root.

A leaf's rank, written in base ``FAN``, is its path. Grouping its digits away from the lowest on
nests the nodes of a block into one row; proofs are then read out of that row. A block ends after
``DIGITS`` digits, so no row holds more than ``FAN ** DIGITS`` leaves. The blocks' own digests are the
leaves of the next tier, which is so many times smaller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import broadcast_if_small
from strata.operators.quality import index_rows
from strata.session import shared_dir

FAN = 16
DIGITS = 3

_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, as lower-case hex digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of the values in turn: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _nodes_at(level: int) -> Column:
    """How many nodes the row's group has after so many levels; ``size`` counts those of this tier."""
    return F.ceil(F.col("size") / FAN ** level)


def _joined(digests: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(digests, start, length), "")


def _nest(nodes: DataFrame) -> DataFrame:
    """``(group, size, block, digest, kids)`` from ``(group, size, rank, digest, kids)``: one row per block.

    ``kids`` holds the nodes below, each with its own ``kids``.
    """
    digits = [F.pmod(F.floor(F.col("rank") / FAN ** i), F.lit(FAN)).cast("int").alias(f"digit{i}") for i in range(DIGITS)]
    rows = nodes.select("group", "size", F.floor(F.col("rank") / FAN ** DIGITS).alias("block"), *digits, "digest", "kids")
    rows = rows.repartition("group", "block")  # the groupings below need no other shuffle
    for level in range(DIGITS):
        above = ["group", "size", "block", *[f"digit{i}" for i in range(level + 1, DIGITS)]]
        rows = rows.groupBy(*above).agg(F.sort_array(F.collect_list(F.struct(f"digit{level}", "digest", "kids"))).alias("kids"))
        # A group that is down to one node has reached its top: the node passes through unchanged.
        made = F.when(_nodes_at(level) > 1, digest(F.array_join("kids.digest", ""))).otherwise(F.get("kids.digest", F.lit(0)))
        rows = rows.withColumn("digest", made)
    return rows


def _proofs(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``(group, rank, item, path, tops)`` for every node that ``blocks`` nests.

    ``above`` holds ``(group, rank, path, tops)`` of the blocks themselves. ``path`` lists, level by
    level, the digests before and after the node on the way up.
    """
    # Blocks meet their own proofs in a group: either side has one row per block.
    sides = (
        blocks.select("group", "block", "size", "kids").withColumn("path", F.lit(None).cast(_PATH))
        .unionByName(above.select("group", F.col("rank").alias("block"), "path", "tops"), allowMissingColumns=True)
    )
    rows = sides.groupBy("group", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "kids", "path", "tops")])
    rows = rows.withColumnRenamed("block", "rank")
    for level in reversed(range(DIGITS)):

        def child(kid: Column, i: Column) -> Column:
            digests, count = F.col("kids.digest"), F.size("kids")
            step = F.struct(_joined(digests, F.lit(1), i).alias("before"), _joined(digests, i + 2, count).alias("after"))
            path = F.when(_nodes_at(level) > 1, F.concat(F.array(step), "path")).otherwise(F.col("path"))
            return F.struct((F.col("rank") * FAN + kid[f"digit{level}"]).alias("rank"), kid["digest"].alias("digest"),
                            kid["kids"].alias("kids"), path.alias("path"))

        rows = rows.select("group", "size", "tops", F.explode(F.transform("kids", child)).alias("kid")).select(
            "group", "size", "tops", "kid.*")
    return rows.select("group", "rank", "digest", F.col("kids").alias("item"), "path", "tops")


def _tiers(leaves: DataFrame, most: int) -> list[DataFrame]:
    """Blocks of leaves, blocks of those blocks and so on, until one block per group is left."""
    tiers = [_nest(leaves).checkpoint()]
    while (most := -(-most // FAN ** DIGITS)) > 1:
        nodes = tiers[-1].select("group", F.ceil(F.col("size") / FAN ** DIGITS).alias("size"), F.col("block").alias("rank"),
                                 "digest", F.lit(None).cast("int").alias("kids"))
        tiers.append(_nest(nodes).checkpoint())
    return tiers


def _numbered(rows: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Add ``rank``, from 0 within the row's ``group``, and ``size``, the group's number of rows; also the largest size."""
    numbered = index_rows(rows, [F.asc_nulls_first("group"), *order], "rank")
    starts = numbered.groupBy(F.col("group").alias("g")).agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("size")).checkpoint()
    found = numbered.join(broadcast_if_small(starts), F.col("group").eqNullSafe(F.col("g")))
    return found.withColumn("rank", F.col("rank") - F.col("start")).drop("g", "start"), starts.agg(F.max("size")).first()[0] or 0


def dataset_manifest(rows: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "source",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """``(id, group, leaf, subroot, root, path, ...)`` for every row of ``rows``.

    A leaf is the digest of ``columns``. Within their group leaves ascend by id, nulls first, and equal
    ids by leaf, so repeated rows are leaves of their own and the order of the input doesn't
    matter. Groups ascend by their UTF-8 bytes, null first. ``subroot`` is the group's
    node, ``path`` the proof for :func:`fold`. ``carry`` names small expressions over ``rows`` to keep
    with each leaf. An empty table gives no rows.
    """
    shared_dir(rows.sparkSession)
    kept = {"id": F.col(id_column), **(carry or {})}
    leaves = rows.select(
        F.col(group_column).alias("group"), leaf_digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(*[c.alias(name) for name, c in kept.items()]).alias("kids"),
    ).checkpoint()
    tiers = _tiers(*_numbered(leaves, [F.asc_nulls_first("kids.id"), F.asc("digest")]))
    subroots = tiers[-1].select(F.lit(0).alias("group"), "digest", F.struct("group").alias("kids"))
    upper = _tiers(*_numbered(subroots, [F.asc_nulls_first("kids.group")]))

    nothing = F.array().cast(_PATH)
    top = upper[-1].select("group", F.col("block").alias("rank"), nothing.alias("path"), F.struct(F.col("digest").alias("root")).alias("tops"))
    sources = reduce(lambda above, blocks: _proofs(blocks, above), reversed(upper), top)
    heads = sources.select(F.col("item.group").alias("group"), F.lit(0).cast("long").alias("rank"), "path",
                           F.struct("tops.root", F.col("digest").alias("subroot")).alias("tops"))
    found = reduce(lambda above, blocks: _proofs(blocks, above), reversed(tiers), heads)
    return found.select("item.id", "group", F.col("digest").alias("leaf"), "tops.subroot", "tops.root", "path",
                        *[F.col(f"item.{name}") for name in (carry or {})])


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof. It is the dataset's root only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(path: Column) -> Column:
    """All digests of a proof, joined level by level, from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
