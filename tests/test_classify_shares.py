"""Classifiers, the rules-table form, and the share plans."""

import datetime as dt

from pyspark.sql import functions as F

from terrastat import jobs
from terrastat.operators.classify import (
    Classifier,
    category_column,
    classify_with_rules_table,
    rules_rows,
    rules_table,
)
from terrastat.operators.shares import shares_known, shares_open
from terrastat.plans import reports
from terrastat.sources.tables import OBSERVATIONS, read_observations


def test_first_match_priority(spark):
    clf = reports.REPORTS["families_by_children"].classifier
    emp = reports.EMPLOYMENT_STATUS
    df = spark.createDataFrame(
        [("Familles – 4 enfants ou plus",), ("Familles – Total, 25 ans ou plus",),
         ("Familles – 1 enfant",), ("Familles – Ensemble",)], "tab_measure_label string")
    got = dict(df.select("tab_measure_label", category_column(clf)).collect())
    assert got == {
        "Familles – 4 enfants ou plus": "4 enfants ou plus",
        "Familles – Total, 25 ans ou plus": "4 enfants ou plus",
        "Familles – 1 enfant": "1 enfant",
        "Familles – Ensemble": None,
    }
    act = spark.createDataFrame(
        [("Inactifs x Ouvriers",), ("ACTIF OCCUPÉ x Ouvriers",), ("Actifs occupés x Ouvriers",)],
        "tab_measure_label string",
    )
    # 'Inactifs' contains 'actif' and so counts in the total.
    assert dict(act.select("tab_measure_label", category_column(emp)).collect()) == {
        "Inactifs x Ouvriers": "Total",
        "ACTIF OCCUPÉ x Ouvriers": "Occupé",
        "Actifs occupés x Ouvriers": "Occupé",
    }


def test_guard_and_merge(spark):
    hotels = reports.REPORTS["hotels_by_stars"].classifier
    shops = reports.REPORTS["shops_by_type"].classifier
    df = spark.createDataFrame(
        [("Capacité des hôtels – 3 étoiles",), ("Capacité des campings – 3 étoiles",),
         ("Nombre d'équipements – Supérette",), ("Nombre d'équipements – Épicerie",),
         ("Nombre d'équipements – épicerie",)],
        "tab_measure_label string",
    )
    got = df.select("tab_measure_label", category_column(hotels).alias("h"), category_column(shops).alias("s")).collect()
    m = {r.tab_measure_label: (r.h, r.s) for r in got}
    assert m["Capacité des hôtels – 3 étoiles"][0] == "3 étoiles"
    assert m["Capacité des campings – 3 étoiles"][0] is None
    assert m["Nombre d'équipements – Supérette"][1] == "Epicerie, Supérette"
    assert m["Nombre d'équipements – Épicerie"][1] == "Epicerie, Supérette"
    assert m["Nombre d'équipements – épicerie"][1] is None  # exact rules are case-sensitive


def test_rules_table_agrees_with_compiled_rules(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    labels = raw.select("id_tab", "tab_measure_label").distinct().cache()
    rules = reports.registry_rules(spark)
    by_table = classify_with_rules_table(labels, rules)
    table_map = {(r.report, r.tab_measure_label): r.category for r in by_table.collect()}
    for name, rep in reports.REPORTS.items():
        mine = labels.where(F.col("id_tab") == rep.id_tab).select(
            "tab_measure_label", category_column(rep.classifier).alias("c")
        )
        for r in mine.collect():
            assert table_map.get((name, r.tab_measure_label)) == r.c, (name, r.tab_measure_label)


def test_rules_table_from_user_rows(spark):
    clf = Classifier.of("contains", [("Grand", ["grand"]), ("Petit", "petit")], guard=["taille"])
    rules = rules_table(spark, rules_rows("demo", "T", clf))
    labels = spark.createDataFrame(
        [("T", "Taille grand"), ("T", "Taille petit"), ("T", "grand"), ("U", "Taille grand")],
        "id_tab string, tab_measure_label string",
    )
    got = {(r.id_tab, r.tab_measure_label): r.category for r in classify_with_rules_table(labels, rules).collect()}
    assert got == {("T", "Taille grand"): "Grand", ("T", "Taille petit"): "Petit"}


CLASSIFIED = [
    ("01001", "Commune", 2022, "A", 1.0),
    ("01001", "Commune", 2022, "A", 2.0),
    ("01001", "Commune", 2022, "B", None),  # present, no value: 0
    ("01002", "Commune", 2022, "A", 0.0),  # total 0: share 0
    ("01003", "Commune", 2022, "B", 3.0),
]


def test_known_and_open_share_plans_agree(spark):
    df = spark.createDataFrame(CLASSIFIED, "geo string, geo_object_label string, time_period int, category string, obs_value double")
    known = shares_known(df, ["A", "B"]).drop("ord")
    opened = shares_open(df).drop("ord")
    assert known.exceptAll(opened).count() == 0 and opened.exceptAll(known).count() == 0
    got = {(r.geo, r.category): (r.total_groupe, r.total, r.part_groupe) for r in known.collect()}
    assert got == {
        ("01001", "A"): (3.0, 3.0, 100.0),
        ("01001", "B"): (0.0, 3.0, 0.0),
        ("01002", "A"): (0.0, 0.0, 0.0),
        ("01003", "B"): (3.0, 3.0, 100.0),
    }


def test_shares_sum_to_100(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    out = reports.run_report(spark, raw, "family_composition")
    sums = out.groupBy("geo", "geo_object_label", "time_period").agg(
        F.sum("part_groupe").alias("s"), F.max("total").alias("t")
    )
    bad = sums.where((F.col("t") != 0) & (F.abs(F.col("s") - 100) > 1e-6)).count()
    assert bad == 0


def test_rule_registry_job_matches_reports(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    general = reports.classify_by_rules(raw, reports.registry_rules(spark))
    for name in ["family_composition", "dwellings_by_rooms", "creations_by_sector", "hotels_by_stars"]:
        mine = reports.run_report(spark, raw, name).select(
            "geo", "geo_object_label", "time_period", "category", "total_groupe", "part_groupe"
        )
        theirs = general.where(F.col("report") == name).select(
            "geo", "geo_object_label", "time_period", "category", "total_groupe", "part_groupe"
        )
        a = {tuple(r[:4]): (r[4], r[5]) for r in mine.collect()}
        b = {tuple(r[:4]): (r[4], r[5]) for r in theirs.collect()}
        assert a.keys() == b.keys(), name
        for k in a:
            assert abs(a[k][0] - b[k][0]) < 1e-6 and abs(a[k][1] - b[k][1]) < 1e-6, (name, k)


def test_rules_reports_count_nobody_twice(spark):
    """Totals beside their parts, and the employed among the active, stay out; rows are made up."""
    at = dt.datetime(2023, 1, 1)
    labels = [
        ("DEN_G1", "Nouvelles – Ensemble", "30"), ("DEN_G1", "Nouvelles – Entrepreneur individuel", "10"),
        ("DEN_G1", "Nouvelles – Autres sociétés", "20"), ("EMP_T3", "Actifs x Ouvriers", "8"),
        ("EMP_T3", "Actifs occupés x Ouvriers", "6"), ("EMP_T3", "Actifs x Employés", "2"), ("EMP_T3", "Emplois x Employés", "9"),
    ]
    raw = spark.createDataFrame([("01001", "A", "Commune", t, "POP", label, 2022, v, at) for t, label, v in labels], OBSERVATIONS)
    out = reports.classify_by_rules(raw, reports.share_rules(spark)).collect()
    assert {(r.report, r.category): (r.total_groupe, r.total) for r in out} == {
        ("creations_by_legal_form", "Entrepreneur individuel"): (10.0, 30.0),
        ("creations_by_legal_form", "Autres sociétés"): (20.0, 30.0),
        ("employment_by_group", "Ouvriers"): (8.0, 10.0),
        ("employment_by_group", "Employés"): (2.0, 10.0),
    }


def test_published_tables_equal_their_queries(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    published = {r.report: r for r in jobs.materialise_reports(spark, odd_dir).collect()}
    assert {"density_table", "density_choropleth", "poverty_choropleth", *jobs.REPORT_JOBS} == set(published)
    for name, report in {n: jobs.REPORT_JOBS[n] for n in ("hotels_by_stars", "employment_by_group", "kpi_cards")}.items():
        stored, computed = spark.read.parquet(published[name].path), report(raw)
        assert stored.exceptAll(computed).isEmpty() and computed.exceptAll(stored).isEmpty()
        assert published[name].n_rows == computed.count()


def test_table_filter_equals_semi_join(spark, odd_dir, monkeypatch):
    """The scan filter built from a rules table's ids keeps exactly the rows a
    semi join keeps, including when the ids hold a null."""
    raw = read_observations(spark, odd_dir)
    tables = spark.createDataFrame([("FAM_T3",), ("LOG_T3",), (None,)], "id_tab string")
    filtered = sorted(map(tuple, reports._rows_of_tables(raw, tables).collect()), key=repr)
    monkeypatch.setattr(reports, "MAX_FILTER_TABLES", 1)
    joined = sorted(map(tuple, reports._rows_of_tables(raw, tables).collect()), key=repr)
    assert filtered == joined
    assert filtered and {r[raw.columns.index("id_tab")] for r in filtered} <= {"FAM_T3", "LOG_T3"}
