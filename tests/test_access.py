"""Nearest suppliers against all pairs, on made-up points all over the globe."""

import math
import random

from terrastat.plans.access import nearest_supplier, places


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_supplier_anywhere(spark):
    rng = random.Random(4)
    at = {f"d{i:03}": (45 + rng.random() / 50, 2 + rng.random() / 50) for i in range(150)}  # many in one small town
    at |= {f"w{i:03}": (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(150)}
    at |= {"n": (90.0, 10.0), "s": (-90.0, 0.0), "e": (0.5, 179.99), "w": (0.5, -179.99), "t1": (10.0, 10.0), "t2": (10.0, 10.0), "t3": (10.0, 10.0)}
    rows = [(g, str(lat).replace(".", ","), str(lon)) for g, (lat, lon) in at.items()]
    rows += [("bad", "NA", "1"), ("none", None, "1"), ("far", "91", "0"), ("east", "1", "180.5")]
    supply = [(g, "dense") for g in at if g < "d140"] + [(g, "rare") for g in ("w001", "w", "t2", "t3")] + [("bad", "dense"), ("unknown", "rare"), ("far", "lost")]
    points = places(spark.createDataFrame(rows, "code_commune string, latitude_centre string, longitude_centre string"))
    found = nearest_supplier(points, spark.createDataFrame(supply, "geo string, category string")).collect()
    assert sorted((r.geo, r.category) for r in found) == sorted((g, c) for g in at for c in ("dense", "rare"))
    for r in found:
        best = min((s != r.geo, km(at[r.geo], at[s]), s) for s, c in supply if c == r.category and s in at and (s == r.geo or (r.geo, c) not in supply))
        assert math.isclose(r.distance_km, best[1], rel_tol=1e-9, abs_tol=1e-6)
        assert r.nearest_geo == best[2]


def test_nobody_supplies(spark):
    points = places(spark.createDataFrame([("a", "1", "1")], "code_commune string, latitude_centre string, longitude_centre string"))
    assert nearest_supplier(points, spark.createDataFrame([], "geo string, category string")).count() == 0
