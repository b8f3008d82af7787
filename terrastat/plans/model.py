"""Gender activity-gap model: features, target, imputation, training, scoring,
explanation and maps.

Data layout. One row per commune and year carries its features as a map
(feature name -> value). The list of kept features is a dictionary of source
labels (bounded by the labels, not the data); it is read on the driver once
to fix the vector layout. Imputation, vector assembly and linear
contributions then run inside each row with array functions, and the
models are MLlib estimators, so all heavy work is distributed.

Feature name = ``id_tab|label`` with 2023 wordings mapped to 2022 ones.
Training rows are 2022 communes with a known gap; scored rows are the 2023
communes.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.functions.values import departement_of
from terrastat.operators.cells import values_of
from terrastat.operators.quantiles import group_quantile
from terrastat.operators.tree_contributions import with_contributions
from terrastat.plans.catalogue import harmonise
from terrastat.session import checkpoint_dir
from terrastat.sources import store

TRAIN_YEAR = 2022
SCORE_YEAR = 2023
TARGET_TABLE = "EMP_T1"
# Target labels: activity rate of men and of women aged 15 to 64 (2022 wording).
ACT_MEN = "Taux d'activité des 15 à 64 ans – Hommes"
ACT_WOMEN = "Taux d'activité des 15 à 64 ans – Femmes"
# Age features: tables of population by age, labels naming an age (' ans').
AGE_TABLES = ["POP_T0", "POP_T2", "POP_T3"]
AGE_MARK = " ans"
MODELS = ["lasso", "random_forest", "boosted_trees"]
SEED = 42


# ------------------------------------------------------------ features


def commune_cells(raw: DataFrame, aliases: DataFrame, years=(TRAIN_YEAR, SCORE_YEAR)) -> DataFrame:
    """Current commune cells of the model years with harmonised labels."""
    src = raw.where((F.col("geo_object_label") == "Commune") & F.col("time_period").isin(list(years)))
    return harmonise(values_of(src), aliases)


def feature_long(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """(geo, time_period, feature, value): one row per commune-year-feature.

    Old and new wording of one label give one feature: the larger non-null value.
    """
    cells = commune_cells(raw, aliases).where(F.col("id_tab") != TARGET_TABLE)
    feature = F.concat_ws("|", "id_tab", "tab_measure_label")
    return cells.groupBy("geo", "time_period", feature.alias("feature")).agg(
        F.max("obs_value").alias("value")
    )


def feature_matrix(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per commune and year with a map of its features (nulls kept)."""
    return feature_long(raw, aliases).groupBy("geo", "time_period").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("features")
    )


def activity_gap_target(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Men's minus women's activity rate per commune and census year."""
    src = raw.where((F.col("geo_object_label") == "Commune") & (F.col("id_tab") == TARGET_TABLE))
    cells = harmonise(values_of(src), aliases)
    lab = F.col("tab_measure_label")
    g = cells.where(lab.isin([ACT_MEN, ACT_WOMEN])).groupBy("geo", "time_period").agg(
        F.count(F.when(lab == ACT_MEN, F.lit(1))).alias("_nm"),
        F.count(F.when(lab == ACT_WOMEN, F.lit(1))).alias("_nw"),
        F.max(F.when(lab == ACT_MEN, F.col("obs_value"))).alias("act_men"),
        F.max(F.when(lab == ACT_WOMEN, F.col("obs_value"))).alias("act_women"),
    )
    return g.where((F.col("_nm") > 0) & (F.col("_nw") > 0)).select(
        "geo", "time_period", "act_men", "act_women",
        (F.col("act_men") - F.col("act_women")).alias("gap"),
    )


# ------------------------------------------------------------- imputation


def kept_features(matrix: DataFrame, min_share: float = 0.5) -> list[str]:
    """Features non-null in at least ``min_share`` of the training-year rows.

    Returns the feature dictionary (bounded by the number of labels), sorted.
    """
    train = matrix.where(F.col("time_period") == TRAIN_YEAR)
    n_rows = train.count()
    if n_rows == 0:
        return []
    counts = (
        train.select(F.explode("features").alias("feature", "value"))
        .where(F.col("value").isNotNull())
        .groupBy("feature")
        .count()
        .where(F.col("count") >= F.lit(min_share * n_rows))
    )
    return sorted(r[0] for r in counts.select("feature").collect())


def _aligned(entries: Column | str, size: int) -> Column:
    """An array of ``size`` values from (position, value) entries; null where there is none.

    Each entry follows as many nulls as positions are skipped before it, so the work
    grows in proportion to the size. Of several entries for a position the first counts.
    """
    none, nulls = F.lit(None).cast("double"), lambda n: F.array_repeat(F.lit(None).cast("double"), n.cast("int"))
    start = F.array(F.struct(F.lit(-1).alias("position"), none.alias("value")))
    ordered = F.coalesce(F.array_sort(entries), F.slice(start, 1, 0))

    def piece(entry: Column, before: Column) -> Column:
        own = F.concat(nulls(entry["position"] - before["position"] - 1), F.array(F.nanvl(entry["value"], none)))
        rest = nulls(F.lit(size - 1) - before["position"])  # the last entry is followed by none
        return F.when(entry.isNull(), rest).when(entry["position"] > before["position"], own).otherwise(nulls(F.lit(0)))

    return F.flatten(F.zip_with(ordered, F.concat(start, ordered), piece))


@dataclass
class Imputed:
    """Imputed wide rows: ``geo, time_period, dep, values (array), imputed (array)``."""

    rows: DataFrame
    features: list[str]

    def long(self) -> DataFrame:
        """One row per commune, year and kept feature."""
        names = F.array(*[F.lit(f) for f in self.features])
        z = F.arrays_zip(names.alias("feature"), F.col("values").alias("value"),
                         F.col("imputed").alias("imputed"))
        return self.rows.select("geo", "time_period", F.inline(z))


def impute_features(matrix: DataFrame, features: list[str] | None = None) -> Imputed:
    """Fill missing kept features: own value, else the département median of
    the year, else the national median of the year, else 0.

    All values stand in arrays in the order of the features, so the work grows in
    proportion to their number.
    """
    feats = kept_features(matrix) if features is None else features
    spark, size = matrix.sparkSession, len(feats)
    positions = spark.createDataFrame(list(enumerate(feats)), "position int, feature string")
    cells = matrix.select("geo", "time_period", departement_of("geo").alias("dep"), F.explode_outer("features").alias("feature", "value"))
    cells = cells.join(positions, "feature", "left").drop("feature")
    entry = F.struct("position", "value")
    known = F.col("position").isNotNull() & F.col("value").isNotNull()
    own = cells.groupBy("geo", "time_period", "dep").agg(F.collect_list(F.when(known, entry)).alias("own"))

    cells = cells.where(known)
    middle = F.median("value").alias("value")
    by_dep = cells.groupBy("dep", "time_period", "position").agg(middle)
    national = cells.groupBy("time_period", "position").agg(middle)
    by_dep = by_dep.groupBy("dep", "time_period").agg(F.collect_list(entry).alias("in_dep"))
    national = national.groupBy("time_period").agg(F.collect_list(entry).alias("in_all"))
    joined = own.join(
        by_dep.withColumn("in_dep", _aligned("in_dep", size)), ["dep", "time_period"], "left"
    ).join(national.withColumn("in_all", _aligned("in_all", size)), "time_period", "left").withColumn("own", _aligned("own", size))

    or_else = lambda first, second: F.when(second.isNull(), first).otherwise(F.zip_with(first, second, lambda a, b: F.coalesce(a, b)))
    filled = or_else(or_else(F.col("own"), F.col("in_dep")), F.col("in_all"))
    rows = joined.select(
        "geo",
        "time_period",
        "dep",
        F.transform(filled, lambda v: F.coalesce(v, F.lit(0.0))).alias("values"),
        F.transform("own", lambda v: v.isNull()).alias("imputed"),
    )
    return Imputed(rows, feats)


# ---------------------------------------------------------------- training


@dataclass
class ModelData:
    features: list[str]
    train: DataFrame  # geo, time_period, dep, values, features (vector), gap
    score: DataFrame  # geo, time_period, dep, values, features (vector)
    targets: DataFrame  # activity_gap_target rows


def age_features(features: list[str]) -> list[str]:
    return [f for f in features if f.split("|", 1)[0] in AGE_TABLES and AGE_MARK in f.split("|", 1)[1]]


def model_data(raw: DataFrame, aliases: DataFrame, without_age: bool = False) -> ModelData:
    """Imputed training and scoring rows with assembled feature vectors.

    The feature matrix, the targets and the imputed rows are checkpointed in
    the shared checkpoint folder: fitting, cross-validation folds and scoring
    pass over them many times, and each pass then reads one row per commune
    and year instead of scanning and aggregating the indicator file again.
    """
    checkpoint_dir(raw.sparkSession)
    matrix = feature_matrix(raw, aliases).checkpoint()
    feats = kept_features(matrix)
    if without_age:
        drop = set(age_features(feats))
        feats = [f for f in feats if f not in drop]
    imp = impute_features(matrix, feats)
    rows = imp.rows.withColumn("features", array_to_vector("values")).checkpoint()
    targets = activity_gap_target(raw, aliases).checkpoint()
    train = rows.where(F.col("time_period") == TRAIN_YEAR).join(
        targets.where(F.col("gap").isNotNull()).select("geo", "time_period", "gap"),
        ["geo", "time_period"],
    )
    score = rows.where(F.col("time_period") == SCORE_YEAR)
    return ModelData(feats, train, score, targets)


def estimator(kind: str, num_trees: int = 30, max_depth: int = 5):
    if kind == "lasso":
        return LinearRegression(
            featuresCol="features", labelCol="gap", elasticNetParam=1.0, regParam=0.05,
            standardization=True, maxIter=200,
        )
    if kind == "random_forest":
        return RandomForestRegressor(
            featuresCol="features", labelCol="gap", numTrees=num_trees, maxDepth=max_depth,
            seed=SEED,
        )
    if kind == "boosted_trees":
        return GBTRegressor(
            featuresCol="features", labelCol="gap", lossType="squared", maxIter=50, maxDepth=2,
            stepSize=0.05, subsamplingRate=1.0, seed=SEED,
        )
    raise ValueError(kind)


# Penalty strengths (on standardised features) tried for the lasso. Features
# of tables without a 2023 release are imputed to the fallback in every 2023
# row, so weakly penalised fits that lean on them transfer badly to the next
# year; the grid starts at a penalty that keeps the model sparse.
LASSO_PENALTIES = [0.2, 0.5, 1.0]


def balanced_folds(train: DataFrame, folds: int, buckets: int = 64) -> DataFrame:
    """Add ``fold``: communes ordered by a hash of their code, dealt round-robin.

    Folds are disjoint, cover every row, differ in size by at most one, and
    are all non-empty as soon as there are ``folds`` rows. The global order
    is numbered without a single-task window: rows are numbered inside
    ``buckets`` hash buckets, and each bucket's offset is the running count
    of the buckets before it (a table of ``buckets`` rows). The result is
    checkpointed: cross-validation reads it several times for each fold, and
    would shuffle the feature vectors each time.
    """
    h = F.xxhash64("geo")
    t = train.withColumn("_h", h).withColumn("_b", F.pmod(h, F.lit(buckets)))
    t = t.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "geo")))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        t.groupBy("_b")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    )
    fold = ((F.col("_off") + F.col("_rn") - 1) % folds).cast("int")
    checkpoint_dir(train.sparkSession)
    return t.join(offsets, "_b").withColumn("fold", fold).drop("_h", "_b", "_rn", "_off").checkpoint()


def fit_lasso(train: DataFrame, folds: int = 3) -> LinearRegressionModel:
    """Lasso with its penalty chosen by k-fold cross-validation (least RMSE,
    ties to the stronger penalty), refitted on all training rows."""
    lr = estimator("lasso")
    grid = ParamGridBuilder().addGrid(lr.regParam, LASSO_PENALTIES).build()
    ev = RegressionEvaluator(labelCol="gap", predictionCol="prediction", metricName="rmse")
    if train.count() < folds:
        raise ValueError(f"cross-validation needs at least {folds} training rows, one for each fold")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, numFolds=folds,
                        foldCol="fold", parallelism=len(LASSO_PENALTIES))
    res = cv.fit(balanced_folds(train.select("geo", "features", "gap"), folds))
    best = min(zip(res.avgMetrics, LASSO_PENALTIES), key=lambda t: (t[0], -t[1]))[1]
    return lr.setRegParam(best).fit(train)


MODEL_CLASSES = {
    "lasso": LinearRegressionModel,
    "random_forest": RandomForestRegressionModel,
    "boosted_trees": GBTRegressionModel,
}

def _store_root(spark: SparkSession, data_key: str, kind: str, without_age: bool,
                settings: tuple[int, int] | None = None) -> str:
    tag = hashlib.sha1(data_key.encode()).hexdigest()[:12]
    suffix = "-without-age" if without_age else ""
    if settings is not None:
        suffix += f"-trees{settings[0]}-depth{settings[1]}"
    return store.output_root(spark, f"models/{kind}{suffix}-{tag}")


def fit_model(spark: SparkSession, data: ModelData, kind: str, data_key: str,
              without_age: bool = False, rf_settings: tuple[int, int] | None = None):
    """Fit (or reuse) a model; it is saved with its feature list.

    A model fitted for the same input folder, feature set and forest settings
    in this session or stored under the model folder is reused.
    ``rf_settings`` (number of trees, depth) applies to the random forest only.
    """
    if kind != "random_forest":
        rf_settings = None
    root = _store_root(spark, data_key, kind, without_age, rf_settings)
    saved = _saved_model_path(spark, root, data.features)
    if saved is not None:
        model = MODEL_CLASSES[kind].load(os.path.join(saved, "model"))
    else:
        if kind == "lasso":
            model = fit_lasso(data.train)
        elif kind == "random_forest":
            model = estimator(kind, *(rf_settings or ())).fit(data.train)
        else:
            model = estimator(kind).fit(data.train)
        path = os.path.join(root, f"{store.VERSION_PREFIX}{store.new_version_id()}")
        model.save(os.path.join(path, "model"))
        # The feature list is written last: its committed folder marks the
        # saved model as complete.
        spark.createDataFrame(
            list(enumerate(data.features)), "position int, feature string"
        ).coalesce(1).write.parquet(os.path.join(path, "features"))
    return model


def _saved_model_path(spark: SparkSession, root: str, features: list[str]) -> str | None:
    """Latest complete saved model under ``root`` fitted on the same features."""
    fs, p = store._fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()
    )
    for name in reversed(names):
        path = os.path.join(root, name)
        if store.exists(spark, os.path.join(path, "features", "_SUCCESS")):
            saved = spark.read.parquet(os.path.join(path, "features")).orderBy("position")
            if [r.feature for r in saved.collect()] == features:
                return path
    return None


def predictions(model, data: ModelData) -> DataFrame:
    return model.transform(data.score).select(
        "geo", "time_period", F.col("prediction").alias("predicted_gap")
    )


# -------------------------------------------------------------- evaluation


def evaluate(preds: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """RMSE, MAE and R² of each model on 2023 communes with a known gap."""
    actual = targets.where((F.col("time_period") == SCORE_YEAR) & F.col("gap").isNotNull()).select(
        "geo", "gap"
    )
    parts = []
    for name, p in preds.items():
        parts.append(p.join(actual, "geo").select(F.lit(name).alias("model"), "gap", "predicted_gap"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    err = F.col("gap") - F.col("predicted_gap")
    g = u.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("gap").alias("_variance"),
    )
    sst = F.col("_variance") * F.col("n")
    return g.select(
        "model", "n", "rmse", "mae",
        F.when(sst > 1e-12, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


def coefficient_importance(spark: SparkSession, models: dict, data: ModelData) -> DataFrame:
    """Scaled lasso coefficients and normalised tree importances per feature."""
    feats = data.features
    stds = data.train.select(
        F.posexplode("values").alias("i", "v")
    ).groupBy("i").agg(F.stddev_samp("v").alias("sd"))
    rows = []
    lasso = models["lasso"]
    for i, c in enumerate(lasso.coefficients.toArray().tolist()):
        rows.append(("lasso", i, feats[i], float(c), None))
    for kind in ("random_forest", "boosted_trees"):
        imp = models[kind].featureImportances.toArray().tolist()
        tot = sum(imp) or 1.0
        for i, v in enumerate(imp):
            rows.append((kind, i, feats[i], None, float(v) / tot))
    t = spark.createDataFrame(rows, "model string, i int, feature string, coefficient double, importance double")
    t = t.join(stds, "i", "left").withColumn(
        "importance",
        F.when(F.col("model") == "lasso", F.abs("coefficient") * F.coalesce("sd", F.lit(0.0))).otherwise(
            F.col("importance")
        ),
    )
    order = Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature"))
    return t.select(
        "model", "feature", "coefficient", "importance",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def training_means(data: ModelData) -> list[float]:
    """Mean of every feature over the training rows (one small vector)."""
    return data.train.select(Summarizer.mean(F.col("features"))).first()[0].toArray().tolist()


def linear_contributions_top5(lasso, data: ModelData, k: int = 5) -> DataFrame:
    """Top-k signed contributions coef·(x − mean) per scored commune, in-row."""
    coefs = lasso.coefficients.toArray().tolist()
    means = training_means(data)
    idx = [i for i, c in enumerate(coefs) if c != 0.0]
    if not idx:
        return data.score.select("geo").where(F.lit(False)).select(
            "geo", F.lit(1).alias("rank"), F.lit("").alias("feature"),
            F.lit(0.0).alias("value"), F.lit(0.0).alias("contribution"),
        )
    entries = F.array(
        *[
            F.struct(
                F.lit(data.features[i]).alias("feature"),
                F.col("values")[i].alias("value"),
                (F.lit(coefs[i]) * (F.col("values")[i] - F.lit(means[i]))).alias("contribution"),
            )
            for i in idx
        ]
    )
    ordered = F.array_sort(
        entries,
        lambda a, b: F.when(F.abs(a["contribution"]) > F.abs(b["contribution"]), -1)
        .when(F.abs(a["contribution"]) < F.abs(b["contribution"]), 1)
        .when(a["feature"] < b["feature"], -1)
        .when(a["feature"] > b["feature"], 1)
        .otherwise(0),
    )
    top = F.slice(ordered, 1, k)
    return data.score.select("geo", F.posexplode(top).alias("pos", "e")).select(
        "geo",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.feature").alias("feature"),
        F.col("e.value").alias("value"),
        F.col("e.contribution").alias("contribution"),
    )


def what_if(lasso, data: ModelData, feature: str, new_value: float) -> DataFrame:
    """Lasso prediction with one feature set to ``new_value``, all else unchanged."""
    scored = lasso.transform(data.score)
    if feature in data.features:
        i = data.features.index(feature)
        coef = float(lasso.coefficients[i])
        old = F.col("values")[i]
    else:
        coef, old = 0.0, F.lit(None).cast("double")
    pred = F.col("prediction")
    return scored.select(
        "geo",
        old.alias("old_value"),
        pred.alias("predicted_gap"),
        (pred + F.lit(coef) * (F.lit(float(new_value)) - F.coalesce(old, F.lit(float(new_value))))).alias(
            "what_if_gap"
        ),
    )


def scenario_changes(data: ModelData, trigger: str, prefix: str) -> DataFrame:
    """Changes (``geo``, ``feature``, ``value``) that bring scored communes to the median.

    Communes with a value of the feature ``trigger`` above its median get the median of
    every feature whose name starts with ``prefix``.
    """
    names = F.array(*[F.lit(f) for f in data.features]).cast("array<string>")
    cells = data.score.select("geo", F.inline(F.arrays_zip(names.alias("feature"), F.col("values").alias("value"))))
    cells = cells.where((F.col("feature") == trigger) | F.col("feature").startswith(prefix))
    medians = group_quantile(cells, ["feature"], "value", result="median")
    above = cells.where(F.col("feature") == trigger).join(medians, "feature").where("value > median").select("geo")
    changed = cells.where(F.col("feature").startswith(prefix)).join(above, "geo", "left_semi")
    return changed.join(medians, "feature").select("geo", "feature", F.col("median").alias("value"))


def what_if_scenarios(models: dict, data: ModelData, changes: DataFrame) -> DataFrame:
    """Predictions of all ``models`` before and after many changes of features at once.

    ``changes`` has ``geo``, ``feature`` and the new ``value``; of several values for one
    feature the largest counts. Unknown communes, unknown features and null values
    change nothing. ``n_changes`` counts features that get another value than before.
    """
    positions = changes.sparkSession.createDataFrame(list(enumerate(data.features)), "position int, feature string")
    changes = changes.where("value is not null").join(positions, "feature").groupBy("geo", "position").agg(F.max("value").alias("value"))
    changes = changes.groupBy("geo").agg(F.collect_list(F.struct("position", "value")).alias("changes"))
    new = _aligned("changes", len(data.features))
    rows = data.score.select("geo", "values", "features").join(changes, "geo", "left").withColumn("new", new)
    rows = rows.withColumn("new", F.zip_with("new", "values", lambda a, b: F.coalesce(a, b)))
    differs = F.filter(F.zip_with("new", "values", lambda a, b: a != b), lambda changed: changed)
    checkpoint_dir(changes.sparkSession)
    rows = rows.select("geo", "features", array_to_vector("new").alias("changed"), F.size(differs).alias("n_changes")).checkpoint()
    parts = []
    for name, model in models.items():
        before = model.transform(rows).withColumnRenamed("prediction", "predicted_gap").drop("features")
        after = model.transform(before.withColumnRenamed("changed", "features"))
        parts.append(after.select(F.lit(name).alias("model"), "geo", "n_changes", "predicted_gap", F.col("prediction").alias("what_if_gap")))
    return reduce(DataFrame.unionByName, parts)


def tree_shapley_values(model, data: ModelData) -> DataFrame:
    """Exact Shapley value of every split feature for every scored commune, with the
    training means as the reference (see :mod:`terrastat.operators.tree_contributions`).
    A feature that no tree splits on has the value 0 and is left out."""
    shares = with_contributions(data.score, model, training_means(data), data.features)
    return shares.select("geo", "feature", "shapley")


def tree_shapley_top5(model, data: ModelData, k: int = 5) -> DataFrame:
    """Top-k features per scored commune by Shapley value, ranked by its size, ties by name."""
    return with_contributions(data.score, model, training_means(data), data.features, k)


def tune_random_forest(data: ModelData, trees=(10, 30), depths=(3, 5), folds: int = 3,
                       parallelism: int = 2) -> DataFrame:
    """Grid of forest settings scored by k-fold cross-validation on training rows.

    Folds are disjoint and cover every training row: communes are ordered by
    a hash of their code and dealt round-robin into ``folds`` folds, so each
    fold is non-empty as soon as there are ``folds`` training communes.
    """
    rf = estimator("random_forest")
    grid = ParamGridBuilder().addGrid(rf.numTrees, list(trees)).addGrid(rf.maxDepth, list(depths)).build()
    ev = RegressionEvaluator(labelCol="gap", predictionCol="prediction", metricName="rmse")
    train = balanced_folds(data.train.select("geo", "features", "gap"), folds)
    cv = CrossValidator(estimator=rf, estimatorParamMaps=grid, evaluator=ev, numFolds=folds,
                        foldCol="fold", parallelism=parallelism)
    model = cv.fit(train)
    spark = data.train.sparkSession
    rows = [
        (int(pm[rf.numTrees]), int(pm[rf.maxDepth]), float(m), folds)
        for pm, m in zip(grid, model.avgMetrics)
    ]
    t = spark.createDataFrame(rows, "num_trees int, max_depth int, cv_rmse double, n_folds int")
    best = Window.orderBy("cv_rmse", "num_trees", "max_depth")
    return t.withColumn("chosen", F.row_number().over(best) == 1)


def actual_vs_predicted(preds: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """Actual and predicted gap per model and scored commune, with the residual."""
    actual = targets.where(F.col("time_period") == SCORE_YEAR).select("geo", F.col("gap").alias("actual_gap"))
    parts = []
    for name, p in preds.items():
        j = p.join(actual, "geo", "left")
        parts.append(
            j.select(
                F.lit(name).alias("model"),
                "geo",
                departement_of("geo").alias("dep"),
                "actual_gap",
                "predicted_gap",
                (F.col("actual_gap") - F.col("predicted_gap")).alias("residual"),
            )
        )
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def prediction_map(preds: DataFrame, boundaries: DataFrame) -> DataFrame:
    """One row per commune outline with its predicted gap (null if not scored)."""
    feats = boundaries.where(F.col("layer") == "communes").select("code")
    j = feats.join(preds.select(F.col("geo").alias("code"), "predicted_gap"), "code", "left")
    return j.select(
        "code", departement_of("code").alias("dep"), "predicted_gap",
        F.col("predicted_gap").isNotNull().alias("has_prediction"),
    )


def prediction_by_departement(avp: DataFrame, model: str = "lasso") -> DataFrame:
    """Département means of predicted and actual gaps for one model."""
    rows = avp.where(F.col("model") == model)
    return rows.groupBy("dep").agg(
        F.count(F.lit(1)).alias("n_communes"),
        F.avg("predicted_gap").alias("mean_predicted"),
        F.count("actual_gap").alias("n_actual"),
        F.avg("actual_gap").alias("mean_actual"),
        F.avg(F.abs("residual")).alias("mean_abs_residual"),
    )
