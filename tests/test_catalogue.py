"""Search, approximate counts and label splitting against brute force."""

import re

from pyspark.sql import functions as F

from terrastat.plans import catalogue
from terrastat.sources.tables import read_label_aliases, read_observations, read_territories


def _word_start(term, text):
    """Brute force: some case-insensitive occurrence of term starts the text or
    follows a character that is neither a letter nor '-'."""
    if text is None:
        return False
    for m in re.finditer(re.escape(term), text, flags=re.IGNORECASE):
        i = m.start()
        if i == 0 or not (text[i - 1].isalpha() or text[i - 1] == "-"):
            return True
    return False


def test_territory_search_brute_force(spark, odd_dir):
    terr = read_territories(spark, odd_dir)
    cat = catalogue.territory_catalogue(terr).collect()
    for q in ["saint", "sur", "le", "44", "l'", "saint sur", "Acg", "", "  "]:
        got = {(r.geo, r.geo_object_label) for r in catalogue.territory_search(terr, q).collect()}
        terms = q.split()
        want = {
            (r.geo, r.geo_object_label)
            for r in cat
            if terms and all(_word_start(t, r.geo) or _word_start(t, r.geo_label) for t in terms)
        }
        assert got == want, q


def test_approx_distinct_within_error(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    approx = catalogue.approx_distinct_territories(raw)
    exact = raw.groupBy("id_tab", "tab_measure_label").agg(
        F.count_distinct("geo", "geo_object_label").alias("exact")
    )
    j = approx.join(exact, ["id_tab", "tab_measure_label"]).collect()
    errs = [abs(r.approx_territories - r.exact) / r.exact for r in j]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(1 <= r.approx_territories <= r.n_rows * 1.1 for r in j)


def test_label_split(spark):
    df = spark.createDataFrame(
        [("T", "Population – Hommes x 15 à 24 ans"), ("T", "Population"),
         ("T", "Logements – Résidences principales x 5 pièces ou plus"),
         ("T", "Taux - activité – Femmes"), ("T", "Boxe x – A x B")],
        "id_tab string, tab_measure_label string",
    )
    got = {r.tab_measure_label: (r.measure, list(r.modalities), r.n_modalities)
           for r in catalogue.label_modalities_split(df).collect()}
    assert got["Population – Hommes x 15 à 24 ans"] == ("Population", ["Hommes", "15 à 24 ans"], 2)
    assert got["Population"] == ("Population", [], 0)
    assert got["Logements – Résidences principales x 5 pièces ou plus"] == (
        "Logements", ["Résidences principales", "5 pièces ou plus"], 2)
    assert got["Taux - activité – Femmes"] == ("Taux - activité", ["Femmes"], 1)
    assert got["Boxe x – A x B"] == ("Boxe x", ["A", "B"], 2)


def test_harmonised_labels_never_keep_new_wording(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    aliases = read_label_aliases(spark, odd_dir)
    h = catalogue.harmonise_labels(raw, aliases)
    bad = h.join(aliases, (h.id_tab == aliases.id_tab) & (h.harmonised_label == aliases.label_2023))
    assert bad.count() == 0
    assert h.where("changed").count() > 0
