"""Map files per département and commune types."""

import json
import os
import random
from collections import Counter
from urllib.parse import unquote

import numpy as np
import pytest

from terrastat import jobs
from terrastat.plans.typology import profiles, typology
from terrastat.sources import store
from terrastat.sources.tables import read_boundaries


def collections(folder):
    """Département -> the one FeatureCollection in its folder."""
    found = {}
    for part in sorted(os.listdir(folder)):
        if part.startswith("dep="):
            files = [f for f in os.listdir(os.path.join(folder, part)) if f.startswith("part-")]
            assert len(files) == 1
            with open(os.path.join(folder, part, files[0]), encoding="utf-8") as file:
                found[unquote(part[4:])] = json.load(file)
    return found


@pytest.mark.parametrize("departement", [None, "2A", "nowhere"])
def test_each_departement_has_one_file_with_its_features(spark, odd_dir, departement):
    rows = [r.asDict() for r in jobs.departement_map_files(spark, odd_dir, departement).collect()]
    outlines = {r.code: r for r in read_boundaries(spark, odd_dir).where("layer in ('communes', 'departements')").collect()}
    dep = lambda r: r.code if r.layer == "departements" else r.code[: 3 if r.code[:2] in ("97", "98") else 2]
    assert {r["code"]: r["dep"] for r in rows} == {c: dep(r) for c, r in outlines.items() if departement in (None, dep(r))}
    folder = store.latest_version_path(spark, jobs.departement_map_root(spark, odd_dir, departement))
    files = collections(folder.removeprefix("file:"))
    assert {d: len(c["features"]) for d, c in files.items()} == Counter(r["dep"] for r in rows)
    written = {f["properties"]["code"]: f for c in files.values() for f in c["features"]}
    for r in rows:
        outline = outlines[r["code"]]
        assert written[r["code"]]["properties"] == r
        geometry = written[r["code"]]["geometry"]
        assert geometry["type"] == outline.geometry_type
        if not any(x != x for polygon in outline.coordinates for ring in polygon for point in ring for x in point):
            assert geometry["coordinates"] == (outline.coordinates if outline.geometry_type == "MultiPolygon" else outline.coordinates[0])
    poor = {r.code: r.taux_pauvrete for r in jobs.poverty_choropleth(spark, odd_dir).collect()}
    dense = {r.code: (r.nom, r.densite) for r in jobs.density_choropleth(spark, odd_dir).collect()}
    for r in rows:
        expected = (*dense[r["code"]], poor[r["code"]]) if r["layer"] == "communes" else (r["code"], None, None)
        assert (r["nom"], r["densite"], r["taux_pauvrete"]) == expected
        assert r["has_value"] == (expected[1:] != (None, None))


def laws(points, placed, groups):
    """Distances are those to the group's mean, all groups have members, and hardly any row is nearer to another."""
    at = {r.geo: (r.groupe, r.distance) for r in placed}
    assert set(at) == set(points)
    means = {g: np.mean([points[c] for c in points if at[c][0] == g], axis=0) for g in {g for g, _ in at.values()}}
    assert sorted(means) == list(range(1, groups + 1))
    misplaced = 0
    for code, (group, distance) in at.items():
        gaps = {g: np.linalg.norm(np.array(points[code]) - m) for g, m in means.items()}
        assert np.isclose(distance, gaps[group], atol=1e-9)
        misplaced += min(gaps.values()) < gaps[group] - 1e-9
    assert misplaced <= len(points) / 100


def test_types_of_made_up_profiles(spark):
    rng = random.Random(2)
    points = {f"c{i}": [rng.gauss(20 * (i % 5), 1), rng.gauss(0, 1), 5.0] for i in range(400)}
    table = lambda p: spark.createDataFrame(list(p.items()), "geo string, profile array<double>")
    placed = typology(table(points), 5).collect()
    laws(points, placed, 5)
    assert all(len({r.groupe for r in placed if int(r.geo[1:]) % 5 == i}) == 1 for i in range(5))
    few = {f"c{i}": [float(i % 3), 1.0] for i in range(50)}
    laws(few, typology(table(few), 8).collect(), 3)
    laws({"one": [1.0]}, typology(table({"one": [1.0]}), 8).collect(), 1)
    assert typology(table(few).where("false")).count() == 0


def test_types_of_communes(spark, sf_small):
    points = {r.geo: r.profile for r in profiles(jobs._obs(spark, sf_small)).collect()}
    shares = {}
    for name in ("family_composition", "dwelling_type", "socio_professional_groups"):
        for r in getattr(jobs, name)(spark, sf_small).where("geo_object_label = 'Commune' and time_period = 2022").collect():
            shares.setdefault(r.geo, {}).setdefault(name, []).append(r.part_groupe)
    complete = {geo: sorted(x for part in s.values() for x in part if x) for geo, s in shares.items() if len(s) == 3}
    assert {geo: sorted(x for x in p if x) for geo, p in points.items()} == complete
    laws(points, jobs.commune_typology(spark, sf_small).collect(), 8)
