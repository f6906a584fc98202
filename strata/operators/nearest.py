"""The nearest neighbours of every listing on the sphere, at any distance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.geo import haversine_km, unit_xyz_km
from strata.operators.aggregates import smallest_k
from strata.operators.geo import located
from strata.operators.quality import index_rows

#: Points of a tile; more only where there would be over ``MAX_TILES`` tiles otherwise.
TILE_POINTS = 2048
#: The boxes of so many tiles are known to every task, 48 bytes each.
MAX_TILES = 65_536

_AXES = ["x", "y", "z"]
_ROUNDING_KM = 1e-6


def _spread(n: Column) -> Column:
    """The lower 16 bits of ``n`` with two zero bits between neighbours."""
    for shift, mask in ((16, 0xFF0000FF), (8, 0xF00F00F00F), (4, 0xC30C30C30C3), (2, 0x249249249249)):
        n = n.bitwiseOR(F.shiftleft(n, shift)).bitwiseAND(F.lit(mask))
    return n


def _curve_key(x: Column, y: Column, z: Column) -> Column:
    """Position on a Z-order curve through cubes of about 200 m."""
    cube = [_spread(F.floor((c + 6372) * (65535 / 12744)).cast("long")) for c in (x, y, z)]
    return cube[0].bitwiseOR(F.shiftleft(cube[1], 1)).bitwiseOR(F.shiftleft(cube[2], 2))


def _distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Straight distances in km; they order points as great-circle distances do."""
    return np.sqrt(sum((a[c].to_numpy()[:, None] - b[c].to_numpy()[None, :]) ** 2 for c in _AXES))


def _reach(distances: np.ndarray, listings: np.ndarray, wanted: int) -> np.ndarray:
    """Per row, the distance within which there are ``wanted`` listings; infinite if there aren't as many."""
    nearest = np.argpartition(distances, min(wanted, distances.shape[1]) - 1, axis=1)[:, :wanted]
    near = np.take_along_axis(distances, nearest, axis=1)
    order = np.argsort(near, axis=1)
    enough = np.cumsum(np.take_along_axis(listings[nearest], order, axis=1), axis=1) >= wanted
    at = np.take_along_axis(near, order, axis=1)[np.arange(len(distances)), enough.argmax(axis=1)]
    return np.where(enough.any(axis=1), at, np.inf)


def _steps(rows: int, columns: int):
    step = max(1, 4_000_000 // max(columns, 1))
    return (slice(i, i + step) for i in range(0, rows, step))


def nearest_listings(df: DataFrame, k: int = 5, tile_points: int = TILE_POINTS) -> DataFrame:
    """``(id, rank, neighbour_id, distance_km)``: the ``k`` nearest other listings of each one with a position.

    ``df`` has one row per id. Equal distances rank by id. Listings at one point share a search, which needs
    only the ``k + 1`` smallest ids there. Points are cut into tiles of bounded size along a space-filling
    curve. A point's own tile tells how far to look at most, and only tiles within that reach are searched too.
    """
    wanted = k + 1  # a listing finds itself
    places = located(df).select("id", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))
    x, y, z = unit_xyz_km(F.col("latitude"), F.col("longitude"))
    points = smallest_k(places, ["latitude", "longitude"], "id", wanted).withColumnsRenamed({"examples": "ids"})
    points = points.select("*", x.alias("x"), y.alias("y"), z.alias("z"), F.size("ids").alias("listings"))
    points = index_rows(points, [_curve_key(F.col("x"), F.col("y"), F.col("z")), F.col("latitude"), F.col("longitude")], "point")
    count = points.count()
    size = max(tile_points, -(-count // MAX_TILES))
    points = points.withColumn("tile", F.floor((F.col("point") - 1) / size).cast("int"))
    edges = [f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in _AXES]
    boxes = np.array([tuple(r)[1:] for r in points.groupBy("tile").agg(*edges).orderBy("tile").collect()]).reshape(-1, 6)

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        """The tiles that each point of one tile has to look into."""
        found = []
        for part in _steps(len(tile), max(len(tile), len(boxes))):
            rows = tile.iloc[part]
            reach = _reach(_distances(rows, tile), tile["listings"].to_numpy(), wanted) + _ROUNDING_KM
            at = rows[_AXES].to_numpy()[:, None, :]
            outside = np.maximum(np.maximum(boxes[None, :, :3] - at, at - boxes[None, :, 3:]), 0)
            row, target = np.nonzero(np.sqrt((outside ** 2).sum(axis=2)) <= reach[:, None])
            found.append(rows.iloc[row][["point", "tile", *_AXES]].assign(reach=reach[row], target=target.astype("int32")))
        return pd.concat(found)

    def look(asked: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        """The nearest points of a tile for the points of another one."""
        found = []
        for part in _steps(len(asked), len(tile)):
            rows = asked.iloc[part]
            distances = _distances(rows, tile)
            within = np.minimum(rows["reach"].to_numpy(), _reach(distances, tile["listings"].to_numpy(), wanted) + _ROUNDING_KM)
            row, other = np.nonzero(distances <= within[:, None])
            found.append(pd.DataFrame({"point": rows["point"].to_numpy()[row], "other": tile["point"].to_numpy()[other]}))
        return pd.concat(found) if found else pd.DataFrame({"point": [], "other": []})

    asked = points.select("point", "tile", *_AXES, "listings").groupBy("tile").applyInPandas(
        search, "point long, tile int, x double, y double, z double, reach double, target int").checkpoint()
    # A group holds the points of two tiles at most, however many tiles look into one.
    pairs = asked.select(F.col("tile").alias("home"), F.col("target").alias("into")).distinct()
    targets = pairs.join(points.select(F.col("tile").alias("into"), "point", *_AXES, "listings"), "into")
    near = asked.groupBy("tile", "target").cogroup(targets.groupBy("home", "into")).applyInPandas(look, "point long, other long")

    here = points.select("point", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    there = points.select(F.col("point").alias("other"), "latitude", "longitude", "ids")
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    found = near.join(here, "point").join(there, "other").select(
        "point", "lat", "lon", F.when(F.col("point") == F.col("other"), 0.0).otherwise(distance).alias("distance_km"),
        F.explode("ids").alias("neighbour_id"))
    order = Window.partitionBy("point").orderBy("distance_km", "neighbour_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted).groupBy("lat", "lon").agg(
        F.array_sort(F.collect_list(F.struct("distance_km", "neighbour_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("id")), 1, k)
    return (
        places.join(best, (F.col("latitude") == F.col("lat")) & (F.col("longitude") == F.col("lon")))
        .select("id", F.posexplode(others).alias("place", "n"))
        .select("id", (F.col("place") + 1).alias("rank"), "n.neighbour_id", "n.distance_km")
    )
