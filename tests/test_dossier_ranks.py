"""The dossier of one territory, ranks in large groups, and whole numbers that add up."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from terrastat import jobs
from terrastat.operators.classify import Classifier, category_column, classify_with_rules_table, rules_rows, rules_table
from terrastat.operators.ranks import numbered, whole_parts
from terrastat.plans.dossier import DOSSIER_REPORTS


def test_ranks_match_a_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["large"] * 8 + ["b", None]), rng.choice([None, "é", "a", "Z", "zz"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "kind string, name string, code int")
    found = numbered(df, "kind", [F.col("name").asc_nulls_last(), F.col("code")]).collect()
    groups = defaultdict(list)
    for kind, name, code in rows:
        groups[kind].append((name is None, (name or "").encode(), code))
    expected = {code: place for members in groups.values() for place, (_, _, code) in enumerate(sorted(members), 1)}
    assert {r.code: r.rank for r in found} == expected
    assert numbered(df.where("false"), "kind", [F.col("code")]).count() == 0


def test_whole_parts_add_up(spark):
    rng = random.Random(6)
    rows = [(g, i, rng.choice([0.5, 1.5, 2.25, rng.uniform(0, 9), None])) for g in range(40) for i in range(rng.randrange(1, 9))]
    rows += [(99, i, x) for i, x in enumerate([0.1 + 0.2, 2.9999999999, 0.7])] + [(98, 0, None)]
    found = whole_parts(spark.createDataFrame(rows, "g int, i int, x double"), ["g"], "x", ["i"], "n").collect()
    groups = defaultdict(list)
    for r in found:
        groups[r.g].append(r)
    for members in groups.values():
        known = [r for r in members if r.x is not None]
        assert all(r.n is None for r in members if r.x is None)
        assert all(abs(r.n - r.x) < 1 + 1e-6 for r in known)
        assert sum(r.n for r in known) == int(round(sum(r.x for r in known), 6) + 0.5)
        up, down = [[(-round(r.x % 1, 6), r.i) for r in known if (r.n > r.x) == above and round(r.x % 1, 6)] for above in (True, False)]
        assert not up or not down or max(up) < min(down)
    assert sorted((r.x, r.n) for r in groups[99]) == [(0.1 + 0.2, 0), (0.7, 1), (2.9999999999, 3)]


def test_default_category(spark):
    clf = Classifier.of("contains", [("A", "aa")], guard=["x"], default="Rest")
    labels = spark.createDataFrame([("T", t) for t in ["x aa", "x b", "aa", "b"]], "id_tab string, tab_measure_label string")
    expected = {"x aa": "A", "x b": "Rest", "aa": None, "b": None}
    assert {r[0]: r[1] for r in labels.select("tab_measure_label", category_column(clf)).collect()} == expected
    table = classify_with_rules_table(labels, rules_table(spark, rules_rows("r", "T", clf)))
    assert {r.tab_measure_label: r.category for r in table.collect()} == {k: v for k, v in expected.items() if v}


@pytest.mark.parametrize("zone, place, year", [("Commune", 0, None), ("Département", 1, None), ("Commune", 2, 2022), ("Commune", 3, 1900)])
def test_dossier_has_every_report_in_order(spark, odd_dir, zone, place, year):
    catalogue = jobs.territory_catalogue(spark, odd_dir).where(F.col("geo_object_label") == zone).orderBy("rank").collect()
    saved = catalogue[place].geo if place else "unknown"
    geo = catalogue[place].geo
    found = [tuple(r) for r in jobs.territory_dossier(spark, odd_dir, zone, saved, year).collect()]
    expected = []
    for name in sorted(DOSSIER_REPORTS):
        rows = getattr(jobs, name)(spark, odd_dir).where((F.col("geo") == geo) & (F.col("geo_object_label") == zone)).collect()
        shown = year or max((r.time_period for r in rows), default=None)
        rows = [r.asDict() for r in rows if r.time_period == shown]
        rows.sort(key=lambda r: (r["ord"] if "ord" in r else -r["total_groupe"], r["category"].encode()))
        for position, r in enumerate(rows, 1):
            expected.append((geo, zone, name, shown, position, r["category"], r["total_groupe"], r["part_groupe"]))
    assert [f[:6] for f in found] == [e[:6] for e in expected]
    for f, e in zip(found, expected):
        assert f[6:8] == pytest.approx(e[6:8])
        assert f[8].endswith(" %") and abs(float(f[8][:-2]) - e[7]) <= 0.05 + 1e-9


def test_dossier_of_an_unknown_zone_type_is_empty(spark, odd_dir):
    assert jobs.territory_dossier(spark, odd_dir, "Quartier").count() == 0
