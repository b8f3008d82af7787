"""Model workflow: planted-model recovery and the laws of the gap models."""

import math
import random

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from terrastat import jobs
from terrastat.plans import model
from terrastat.sources import store


def test_lasso_finds_planted_linear_model(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        x = [rnd.gauss(0, 1) for _ in range(6)]
        rows.append((f"{i:05d}", x, 2.0 * x[0] - 3.0 * x[1] + 0.01 * rnd.gauss(0, 1)))
    df = spark.createDataFrame(rows, "geo string, values array<double>, gap double").withColumn(
        "features", array_to_vector("values")
    )
    fitted = model.fit_lasso(df)
    coefs = fitted.coefficients.toArray().tolist()
    top = sorted(range(6), key=lambda i: -abs(coefs[i]))[:2]
    assert set(top) == {0, 1}
    assert coefs[0] > 0 > coefs[1]
    assert all(abs(c) < 0.2 for c in coefs[2:])


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    data = jobs._data(spark, sf_small)
    models = {k: jobs._fit(spark, sf_small, data, k) for k in model.MODELS}
    preds = {k: model.predictions(m, data) for k, m in models.items()}
    return data, models, preds


def _baseline_rmse(data):
    mean_gap = data.train.agg(F.avg("gap")).first()[0]
    act = data.targets.where((F.col("time_period") == 2023) & F.col("gap").isNotNull())
    return act.agg(F.sqrt(F.avg((F.col("gap") - F.lit(mean_gap)) ** 2))).first()[0]


def test_quality_law_and_metrics(fitted):
    data, _, preds = fitted
    base = _baseline_rmse(data)
    ev = {r.model: r for r in model.evaluate(preds, data.targets).collect()}
    assert set(ev) == set(model.MODELS)
    assert len({r.n for r in ev.values()}) == 1
    for r in ev.values():
        assert r.mae <= r.rmse + 1e-12
        assert r.rmse <= 1.05 * base, (r.model, r.rmse, base)


def test_forest_predictions_within_training_range(fitted):
    data, _, preds = fitted
    lo, hi = data.train.agg(F.min("gap"), F.max("gap")).first()
    p = preds["random_forest"].agg(F.min("predicted_gap"), F.max("predicted_gap")).first()
    assert lo - 1e-9 <= p[0] and p[1] <= hi + 1e-9
    for k in model.MODELS:
        assert preds[k].where(F.isnan("predicted_gap") | F.col("predicted_gap").isNull()).count() == 0


def test_linear_contributions_add_up(fitted):
    data, models, preds = fitted
    lasso = models["lasso"]
    coefs = lasso.coefficients.toArray().tolist()
    means = model.training_means(data)
    at_means = lasso.intercept + sum(c * m for c, m in zip(coefs, means))
    rows = data.score.select("geo", "values").collect()
    pred = {r.geo: r.predicted_gap for r in preds["lasso"].collect()}
    for r in rows[:20]:
        total = sum(c * (v - m) for c, v, m in zip(coefs, r["values"], means))
        assert math.isclose(at_means + total, pred[r.geo], rel_tol=1e-6, abs_tol=1e-6)
    top = model.linear_contributions_top5(lasso, data)
    counts = top.groupBy("geo").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    nz = sum(1 for c in coefs if c != 0)
    assert counts.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("n") > min(5, nz))).count() == 0


def test_what_if_law(fitted):
    data, models, _ = fitted
    lasso = models["lasso"]
    feature = "REV_T1|Taux de pauvreté (%)"
    out = model.what_if(lasso, data, feature, 10.0).collect()
    coef = float(lasso.coefficients[data.features.index(feature)]) if feature in data.features else 0.0
    for r in out:
        expected = 0.0 if r.old_value is None else coef * (10.0 - r.old_value)
        assert math.isclose(r.what_if_gap - r.predicted_gap, expected, abs_tol=1e-9)


def test_importance_ranks(spark, fitted):
    data, models, _ = fitted
    imp = model.coefficient_importance(spark, models, data)
    for kind in ("random_forest", "boosted_trees"):
        s = imp.where(F.col("model") == kind).agg(F.sum("importance")).first()[0]
        assert math.isclose(s, 1.0, abs_tol=1e-9)
    assert imp.groupBy("model").agg(F.countDistinct("rank").alias("r"), F.count("*").alias("n")).where(
        F.col("r") != F.col("n")).count() == 0


def test_imputation_fills_every_kept_feature(spark, sf_small):
    matrix = jobs.feature_matrix(spark, sf_small)
    imp = model.impute_features(matrix)
    long = imp.long()
    assert long.where(F.col("value").isNull()).count() == 0
    n_rows = matrix.where(F.col("time_period").isin(2022, 2023)).count()
    assert long.count() == n_rows * len(imp.features)


def test_tune_grid_has_one_choice(spark, fitted):
    data, _, _ = fitted
    grid = model.tune_random_forest(data).collect()
    assert len(grid) >= 4 and sum(r.chosen for r in grid) == 1
    best = min(grid, key=lambda r: (r.cv_rmse, r.num_trees, r.max_depth))
    assert [r for r in grid if r.chosen][0] == best


def test_forest_takes_tuned_settings(spark, sf_small, scratch_dir):
    """Once the search has run on an input, forests fitted on it use the chosen settings."""
    spark.conf.set(store.OUTPUT_SETTING, scratch_dir)
    try:
        assert jobs._chosen_forest_settings(spark, sf_small) is None
        grid = jobs.tune_random_forest(spark, sf_small).collect()
        chosen = [r for r in grid if r.chosen][0]
        assert jobs._chosen_forest_settings(spark, sf_small) == (chosen.num_trees, chosen.max_depth)
        forest = jobs._fit(spark, sf_small, jobs._data(spark, sf_small), "random_forest")
        assert forest.getNumTrees == chosen.num_trees
        assert forest.getMaxDepth() == chosen.max_depth
    finally:
        spark.conf.unset(store.OUTPUT_SETTING)


def _planted(spark, n_rows=240, n_feats=5, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_rows):
        x = [rnd.uniform(0, 10) for _ in range(n_feats)]
        rows.append((f"{i:05d}", x, 3.0 * x[0] - 2.0 * x[2] + (5.0 if x[1] > 5 else 0.0) + rnd.gauss(0, 0.1)))
    df = spark.createDataFrame(rows, "geo string, values array<double>, gap double").withColumn(
        "features", array_to_vector("values")
    )
    names = [f"T|f{i}" for i in range(n_feats)]
    return model.ModelData(names, df, df.where(F.col("geo") < "00040").drop("gap"), df)


def _predict(fitted_model, spark, vectors):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i int, values array<double>")
    out = fitted_model.transform(df.withColumn("features", array_to_vector("values")))
    return [r.prediction for r in out.orderBy("i").collect()]


def test_tree_shapley_exact_for_additive_model(spark):
    """Depth-one boosted trees are a sum of one-feature steps, so each
    feature has exactly f(reference with that feature switched) − f(reference)."""
    from pyspark.ml.regression import GBTRegressor

    data = _planted(spark)
    gbt = GBTRegressor(labelCol="gap", maxDepth=1, maxIter=30, stepSize=0.3, seed=1).fit(data.train)
    phi = {(r.geo, r.feature): r.shapley for r in model.tree_shapley_values(gbt, data).collect()}
    means = model.training_means(data)
    used = [i for i, v in enumerate(gbt.featureImportances.toArray()) if v > 0]
    assert used and {f for _, f in phi} == {data.features[i] for i in used}
    score = data.score.select("geo", "values").collect()
    for r in score[:10]:
        vectors = [means]
        for j in used:
            v = list(means)
            v[j] = r["values"][j]
            vectors.append(v)
        p = _predict(gbt, spark, vectors)
        for k, j in enumerate(used):
            assert math.isclose(phi[(r.geo, data.features[j])], p[k + 1] - p[0], abs_tol=1e-9)


def test_tree_shapley_adds_up_to_prediction_gap(spark):
    """Contributions add up to f(commune) − f(reference)."""
    from pyspark.ml.regression import RandomForestRegressor

    data = _planted(spark, seed=5)
    rf = RandomForestRegressor(labelCol="gap", numTrees=12, maxDepth=4, seed=2).fit(data.train)
    phi = model.tree_shapley_values(rf, data)
    sums = {r.geo: r.total for r in phi.groupBy("geo").agg(F.sum("shapley").alias("total")).collect()}
    score = data.score.select("geo", "values").orderBy("geo").collect()
    means = model.training_means(data)
    p = _predict(rf, spark, [means] + [r["values"] for r in score])
    assert len(sums) == len(score)
    for k, r in enumerate(score):
        assert math.isclose(sums[r.geo], p[k + 1] - p[0], abs_tol=1e-9)
    top = model.tree_shapley_top5(rf, data)
    assert top.where(F.col("rank") > 5).count() == 0
    assert top.groupBy("geo").count().count() == len(score)


def test_tree_shapley_equals_mean_over_all_orders(spark):
    """Brute force: switch the features on in every order and average the steps."""
    from itertools import permutations

    from pyspark.ml.regression import GBTRegressor

    data = _planted(spark, n_feats=4, seed=9)
    gbt = GBTRegressor(labelCol="gap", maxDepth=4, maxIter=5, stepSize=0.5, seed=1).fit(data.train)
    phi = {(r.geo, r.feature): r.shapley for r in model.tree_shapley_values(gbt, data).collect()}
    means, rows = model.training_means(data), data.score.select("geo", "values").orderBy("geo").collect()[:5]
    mixes = [[r["values"][i] if s >> i & 1 else means[i] for i in range(4)] for r in rows for s in range(16)]
    predicted = _predict(gbt, spark, mixes)
    for k, r in enumerate(rows):
        value, expected = predicted[16 * k : 16 * k + 16], [0.0] * 4
        for order in permutations(range(4)):
            on = 0
            for i in order:
                expected[i] += (value[on | 1 << i] - value[on]) / 24
                on |= 1 << i
        for i in range(4):
            assert math.isclose(phi.get((r.geo, f"T|f{i}"), 0.0), expected[i], abs_tol=1e-9)


def test_lasso_needs_a_row_for_each_fold(spark):
    data = _planted(spark, n_rows=2)
    with pytest.raises(ValueError, match="at least 3 training rows"):
        model.fit_lasso(data.train)


def test_both_models_without_age_share_their_rows(spark, sf_small, monkeypatch):
    """Features are gathered and imputed once, not for each model."""
    made, data = [], jobs._data
    monkeypatch.setattr(jobs, "_data", lambda *given, **more: (made.append(given), data(*given, **more))[1])
    rows = jobs.predictions_without_age(spark, sf_small).groupBy("model").count().collect()
    assert {r.model for r in rows} == {"lasso", "boosted_trees"} and len({r["count"] for r in rows}) == 1
    assert len(made) == 1
