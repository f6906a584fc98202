"""Connected components of a link table, in rounds that shorten every chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node in ``links``; a component is named by its smallest node.

    Each round links all larger neighbours of a node to its smallest neighbour, then all
    smaller ones. Both steps keep the components and roughly halve the length of chains,
    so the number of rounds grows with the logarithm of the longest chain. Rounds run until
    the links no longer change: every node then points straight at its smallest node.
    Rows with a null end are ignored; a row linking a node to itself makes it a component.
    """
    shared_dir(links.sparkSession)  # names the checkpoint folder where the session has none yet
    ends = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    ends = ends.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct().checkpoint()
    alone = ends.where("u = v").select(F.col("u").alias("node"))
    star, seen = ends.where("u <> v"), None
    while True:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        star = smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        state = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = star.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = star.select(F.col("v").alias("node")).unionByName(alone).distinct()
    return members.unionByName(
        roots.join(members, "node", "left_anti").select("node", F.col("node").alias("component"))
    )
