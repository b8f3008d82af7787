"""Features, imputation and changed inputs of the model, on made-up communes and against hand-edited rows."""

import math
import statistics

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from terrastat import jobs
from terrastat.plans import model


def test_imputation_order(spark):
    rows = [
        ("01001", {"a": 1.0, "b": None, "rare": 5.0}), ("01002", {"a": 3.0, "b": 7.0}), ("01003", {"b": None}),
        ("02001", {"a": None}), ("02002", {"a": None, "b": 1.0, "c": 2.0}), ("97101", {"c": 4.0, "b": 2.0, "a": 10.0}), ("97201", {}),
    ]
    matrix = spark.createDataFrame([(g, 2022, f) for g, f in rows] + [("01001", 2023, {"a": 8.0})], "geo string, time_period int, features map<string,double>")
    found = {(r.geo, r.time_period): (r["values"], r.imputed) for r in model.impute_features(matrix, ["a", "b", "c"]).rows.collect()}
    own, new = False, True
    assert found == {
        ("01001", 2022): ([1.0, 7.0, 3.0], [own, new, new]),  # b of the département, c of the country
        ("01002", 2022): ([3.0, 7.0, 3.0], [own, own, new]),
        ("01003", 2022): ([2.0, 7.0, 3.0], [new, new, new]),
        ("02001", 2022): ([3.0, 1.0, 2.0], [new, new, new]),
        ("02002", 2022): ([3.0, 1.0, 2.0], [new, own, own]),
        ("97101", 2022): ([10.0, 2.0, 4.0], [own, own, own]),
        ("97201", 2022): ([3.0, 2.0, 3.0], [new, new, new]),
        ("01001", 2023): ([8.0, 0.0, 0.0], [own, new, new]),  # nobody has b or c that year
    }
    assert model.impute_features(matrix, []).rows.count() == 8


def test_values_are_aligned_inside_spark(spark):
    """Rows of many features as Python objects would fill the memory of a worker."""
    given = [[(2, 5.0), (0, 1.0)], [], None, [(1, None), (3, 4.0)], [(1, math.nan), (2, 3.0)], [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0)]]
    rows = spark.createDataFrame([(i, e) for i, e in enumerate(given)], "id int, entries array<struct<position:int,value:double>>")
    aligned = rows.select("id", model._aligned("entries", 4).alias("v"))
    assert [r.v for r in aligned.orderBy("id").collect()] == [
        [1.0, None, 5.0, None], [None] * 4, [None] * 4, [None, None, None, 4.0], [None, None, 3.0, None], [1.0, 2.0, 3.0, 4.0]]
    assert "Python" not in aligned._jdf.queryExecution().executedPlan().toString()


def test_feature_matrix_has_the_current_cells(spark, odd_dir):
    latest = jobs.ingest_observations(spark, odd_dir).where("geo_object_label = 'Commune' and id_tab = 'REV_T1' and time_period = 2022").collect()
    expected = {(r.geo, f"REV_T1|{r.tab_measure_label}"): r.obs_value for r in latest}
    cells = jobs.feature_matrix(spark, odd_dir).where("time_period = 2022").select("geo", F.explode("features").alias("feature", "value"))
    found = {(r.geo, r.feature): r.value for r in cells.where(F.col("feature").startswith("REV_T1|")).collect()}
    assert len(found) > 10 and all(found[k] == expected[k] for k in found.keys() & expected.keys())
    assert len(found.keys() & expected.keys()) > 0.8 * len(expected)


@pytest.fixture(scope="module")
def scored(spark, sf_small):
    data = jobs._data(spark, sf_small)
    return data, {k: jobs._fit(spark, sf_small, data, k) for k in model.MODELS}


def test_scenarios_equal_rows_edited_by_hand(spark, scored):
    data, fitted = scored
    rows = {r.geo: list(r["values"]) for r in data.score.collect()}
    some, names = sorted(rows)[:5], data.features
    changes = [(some[0], names[0], 5.0), (some[0], names[-1], 7.0), (some[0], names[0], 4.0), (some[1], names[1], rows[some[1]][1]),
               (some[2], "unknown", 1.0), ("nowhere", names[0], 1.0), (some[3], names[2], None)]
    out = model.what_if_scenarios(fitted, data, spark.createDataFrame(changes, "geo string, feature string, value double")).collect()
    assert len(out) == len(rows) * len(fitted)
    edited = {g: list(v) for g, v in rows.items()}
    edited[some[0]][0], edited[some[0]][-1] = 5.0, 7.0
    for kind, fit in fitted.items():
        table = spark.createDataFrame(list(edited.items()), "geo string, v array<double>").withColumn("features", array_to_vector("v"))
        expected = {r.geo: r.prediction for r in fit.transform(table).collect()}
        for r in (r for r in out if r.model == kind):
            assert math.isclose(r.what_if_gap, expected[r.geo], abs_tol=1e-9)
            assert r.n_changes == sum(a != b for a, b in zip(edited[r.geo], rows[r.geo]))
            assert r.n_changes or r.what_if_gap == r.predicted_gap


def test_default_scenario_brings_poor_communes_to_the_median(scored):
    data, _ = scored
    rate = "REV_T1|Taux de pauvreté (%)"
    rows = {r.geo: dict(zip(data.features, r["values"])) for r in data.score.collect()}
    found = {(r.geo, r.feature): r.value for r in model.scenario_changes(data, rate, "REV_T1|").collect()}
    middle = {f: statistics.median(v[f] for v in rows.values()) for f in data.features if f.startswith("REV_T1|")}
    poor = [g for g, v in rows.items() if rate in middle and v[rate] > middle[rate]]
    assert found.keys() == {(g, f) for g in poor for f in middle}
    assert all(math.isclose(value, middle[f], rel_tol=1e-12) for (_, f), value in found.items())


def test_actual_map_and_departement_rows(spark, sf_small, scored):
    data, fitted = scored
    gaps = {r.geo: r.gap for r in data.targets.where("time_period = 2023").collect()}
    guess = {r.geo: r.predicted_gap for r in model.predictions(fitted["lasso"], data).collect()}
    rows = [r for r in jobs.actual_vs_predicted(spark, sf_small).collect() if r.model == "lasso"]
    assert {r.geo: (r.actual_gap, r.predicted_gap) for r in rows} == {g: (gaps.get(g), p) for g, p in guess.items()}
    assert all(r.residual is None if r.actual_gap is None else math.isclose(r.residual, r.actual_gap - r.predicted_gap) for r in rows)
    assert all(r.predicted_gap == guess.get(r.code) and r.has_prediction == (r.code in guess) for r in jobs.prediction_map(spark, sf_small).collect())
    for r in jobs.prediction_by_departement(spark, sf_small).collect():
        mine = [p for g, p in guess.items() if g[: 3 if g[:2] in ("97", "98") else 2] == r.dep]
        assert r.n_communes == len(mine) and math.isclose(r.mean_predicted, sum(mine) / len(mine))
