"""Points in outlines and highlights of communes, each against all pairs."""

import math
import random
from collections import defaultdict

from terrastat import jobs
from terrastat.plans.highlights import HIGHLIGHT_REPORTS
from terrastat.plans.placement import points_in_outlines


def winding(ring, x, y):
    """Whether the angles from the point to the ring's corners add up to a turn."""
    turn = 0.0
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        angle = math.atan2(by - y, bx - x) - math.atan2(ay - y, ax - x)
        turn += (angle + math.pi) % (2 * math.pi) - math.pi
    return abs(turn) > math.pi


def star(rng, x, y, size):
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(rng.randrange(5, 12))) + [6.28]
    return [[x + size * rng.uniform(0.3, 1) * math.cos(a), y + size * rng.uniform(0.3, 1) * math.sin(a)] for a in [0.0, 1.5, 3.0, 4.5] + angles]


def test_points_are_found_in_outlines_of_any_size(spark):
    rng = random.Random(8)
    outlines = []
    for i in range(150):
        x, y, size = rng.uniform(-20, 20), rng.uniform(-20, 20), 10 ** rng.uniform(-4, 1.3)
        ring = sorted(star(rng, x, y, size), key=lambda p: math.atan2(p[1] - y, p[0] - x))
        hole = [[x + a * size / 9, y + b * size / 9] for a, b in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]
        outlines.append((f"o{i}", [[ring, hole], [[[50.0 + i, 1.0], [50.5 + i, 1.0], [50.5 + i, 2.0]]]]))
    points = [(f"p{i}", rng.uniform(-25, 25), rng.uniform(-25, 25)) for i in range(400)]
    points += [(f"q{i}", o[1][0][0][0][0] * 0.7 + o[1][0][1][0][0] * 0.3, o[1][0][0][0][1] * 0.7 + o[1][0][1][0][1] * 0.3) for i, o in enumerate(outlines)]
    points += [(f"s{i}", 50.4 + i, 1.3) for i in range(5)]
    odd = [("none", []), ("flat", [[[[0.0, 0.0], [9.0, 9.0], [3.0, 3.0]]]]), ("dot", [[[[1.0, 1.0]]]]), ("gaps", [[[[60.0, 50.0], [float("nan"), 0.0], [61.0, 50.0], [None, 1.0], [60.0, 51.0]]]])]
    points += [("on flat", 2.5, 2.4999), ("in gaps", 60.2, 50.2)]
    found = points_in_outlines(
        spark.createDataFrame(points, "id string, x double, y double"),
        spark.createDataFrame(outlines + odd, "code string, coordinates array<array<array<array<double>>>>"),
    ).collect()
    expected = {(p, code) for p, x, y in points for code, polygons in outlines
                if any(winding(rings[0], x, y) and not any(winding(h, x, y) for h in rings[1:]) for rings in polygons)}
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected | {("in gaps", "gaps")}
    assert len(expected) > 200


def test_every_centre_has_a_row(spark, odd_dir):
    rows = jobs.centres_in_outlines(spark, odd_dir).collect()
    assert {r.geo for r in jobs.density_table(spark, odd_dir).collect()} <= {r.geo for r in rows}
    assert any(r.is_own for r in rows) and all(r.is_own == (r.geo == r.outline_code) for r in rows)


def test_highlights_are_the_largest_gaps(spark, odd_dir):
    shares, totals = {}, defaultdict(set)
    for name in HIGHLIGHT_REPORTS:
        for r in getattr(jobs, name)(spark, odd_dir).collect():
            if r.total > 0 and r.geo_object_label in ("Commune", "Département"):
                place = (r.geo_object_label, r.geo)
                totals[place, name].add(r.time_period)
                if r.total_groupe > 0:
                    shares.setdefault((place, name, r.time_period), {})[r.category] = r.part_groupe
    expected = defaultdict(list)
    for (kind, geo), name in list(totals):
        around = ("Département", geo[:3] if geo[:2] in ("97", "98") else geo[:2])
        years = totals[(kind, geo), name] & totals.get((around, name), set())
        if kind == "Commune" and years:
            own, other = (shares.get((p, name, max(years)), {}) for p in ((kind, geo), around))
            for category in own.keys() & other.keys():
                gap = own[category] - other[category]
                if round(abs(gap), 6):
                    expected[geo].append((-round(abs(gap), 6), name, category, max(years), gap))
    found = defaultdict(list)
    for r in jobs.territory_highlights(spark, odd_dir).orderBy("geo", "rank").collect():
        assert r.rank == len(found[r.geo]) + 1
        found[r.geo].append((r.report, r.category, r.time_period, round(r.ecart, 5)))
    assert found == {geo: [(n, c, y, round(gap, 5)) for _, n, c, y, gap in sorted(rows)[:5]] for geo, rows in expected.items()}
    assert found
