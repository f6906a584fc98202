import math
import random

import pytest

from strata.operators.nearest import nearest_listings


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def spread_listings():
    """A town, one crowded point, both poles, the 180th meridian and some lonely places."""
    draw = random.Random(5)
    places = [(48 + draw.gauss(0, 0.05), 11 + draw.gauss(0, 0.05)) for _ in range(150)]
    places += [(10.0, 20.0)] * 60 + [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.01, 179.99), (-0.0, 0.0), (0.0, -0.0)]
    places += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    return {f"id{i:03}": p for i, p in enumerate(places)}


@pytest.mark.parametrize("tile_points", [8, 2048])
def test_same_as_comparing_all(spark, tile_points):
    listings = spread_listings()
    rows = [(i, *p) for i, p in listings.items()] + [("unplaced", None, 1.0), ("beyond", 91.0, 0.0)]
    found = nearest_listings(spark.createDataFrame(rows, "id string, latitude double, longitude double"), tile_points=tile_points).collect()
    ranked = {(r.id, r.rank): r for r in found}
    assert len(ranked) == len(found) == 5 * len(listings)
    for i, place in listings.items():
        best = sorted((km(place, p), o) for o, p in listings.items() if o != i)[:5]
        own = [ranked[i, n] for n in range(1, 6)]
        assert len({r.neighbour_id for r in own} - {i}) == 5
        assert [r.distance_km for r in own] == pytest.approx([d for d, _ in best], abs=1e-6)
        assert all(r.distance_km == pytest.approx(km(place, listings[r.neighbour_id]), abs=1e-6) for r in own)
    crowd = [i for i, p in listings.items() if p == (10.0, 20.0)]
    assert [ranked[crowd[-1], n].neighbour_id for n in range(1, 6)] == crowd[:5]
    assert [ranked[crowd[2], n].neighbour_id for n in range(1, 6)] == crowd[:2] + crowd[3:6]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_listings(spark, count):
    rows = [(str(i), float(i), 0.0) for i in range(count)]
    found = nearest_listings(spark.createDataFrame(rows, "id string, latitude double, longitude double")).collect()
    assert len(found) == count * (count - 1)
