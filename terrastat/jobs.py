"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the delivered tables as ``<name>.parquet``
(observations, territories, communes, boundaries, label_aliases). Jobs that
publish a table (clean cube, density table, map files, quarantine, model
predictions) write it as a new committed version under the output root
(``spark.terrastat.output.dir``, or a folder inside ``spark.checkpoint.dir``)
and return what they wrote.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.values import utc_instant
from terrastat.plans import access, breaks, catalogue, dossier, geo, highlights, indicators, ingest, model, placement, publication, reports, typology
from terrastat.session import checkpoint_dir
from terrastat.sources import geojson, store
from terrastat.sources.tables import (
    read_boundaries,
    read_communes,
    read_label_aliases,
    read_observations,
    read_territories,
    table_path,
)
from terrastat.streaming import observations as streams


def _tag(spark: SparkSession, data_dir: str) -> str:
    return hashlib.sha1(store.full_path(spark, data_dir).encode()).hexdigest()[:12]


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir)


# ------------------------------------------------------------ share reports


def _report(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return reports.run_report(spark, _obs(spark, data_dir), name)

    job.__name__ = name
    job.__doc__ = f"Share report '{name}' for every territory and year."
    return job


family_composition = _report("family_composition")
families_by_children = _report("families_by_children")
residence_one_year_before = _report("residence_one_year_before")
hotels_by_stars = _report("hotels_by_stars")
campings_by_stars = _report("campings_by_stars")
collective_lodging = _report("collective_lodging")
schools_short = _report("schools_short")
schools_culture = _report("schools_culture")
dwellings_by_rooms = _report("dwellings_by_rooms")
occupancy_index = _report("occupancy_index")
dwellings_by_period = _report("dwellings_by_period")
dwelling_type = _report("dwelling_type")
shops_by_type = _report("shops_by_type")
health_professions = _report("health_professions")
socio_professional_groups = _report("socio_professional_groups")
legal_units_by_sector = _report("legal_units_by_sector")
establishments_by_sector = _report("establishments_by_sector")
creations_by_sector = _report("creations_by_sector")


def tourism_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tourism_page(_obs(spark, data_dir))


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unmatched_labels(spark, _obs(spark, data_dir))


def rule_registry_classify(spark: SparkSession, data_dir: str, rules: DataFrame | None = None) -> DataFrame:
    """Reports by a rules table (see :data:`terrastat.operators.classify.RULES_SCHEMA`);
    without one, all built-in reports."""
    return reports.classify_by_rules(_obs(spark, data_dir), reports.share_rules(spark) if rules is None else rules)


def territory_dossier(spark: SparkSession, data_dir: str, zone_type: str = "Commune",
                      saved: str | None = None, year: int | None = None) -> DataFrame:
    """Every report of one territory: the saved one of a zone type, or else its first by name."""
    return dossier.territory_dossier(_obs(spark, data_dir), read_territories(spark, data_dir), zone_type, saved, year)


def territory_highlights(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """What sets each commune apart: the shares that differ most from those of its département."""
    return highlights.territory_highlights(_obs(spark, data_dir), most)


# ------------------------------------------------------------ indicators


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.age_pyramid(_obs(spark, data_dir))


def age_structure_change(spark: SparkSession, data_dir: str, first: int = 2016, last: int = 2022) -> DataFrame:
    """Change of every territory's population by sex and age between two censuses, in whole persons."""
    return indicators.age_structure_change(_obs(spark, data_dir), first, last)


def employment_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.employment_by_group(_obs(spark, data_dir))


def births_deaths_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.births_deaths_series(_obs(spark, data_dir))


def voters_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.voters_series(_obs(spark, data_dir))


def creations_by_legal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.creations_by_legal_form(_obs(spark, data_dir))


def establishment_creation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.establishment_creation_series(_obs(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.kpi_cards(_obs(spark, data_dir))


def indicator_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_growth(_obs(spark, data_dir))


def latest_value_per_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.latest_value_per_territory(_obs(spark, data_dir))


def area_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.area_slice(_obs(spark, data_dir))


def population_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.population_rank(_obs(spark, data_dir))


def poverty_income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.poverty_income_correlation(_obs(spark, data_dir))


def share_change_between_censuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.share_change_between_censuses(_obs(spark, data_dir))


def indicator_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_wide(_obs(spark, data_dir))


def commune_typology(spark: SparkSession, data_dir: str, groups: int = 8) -> DataFrame:
    """Communes in ``groups`` types by the shares of their families, dwellings and occupations in 2022."""
    return typology.typology(typology.profiles(_obs(spark, data_dir)), groups)


# ------------------------------------------------------------ catalogues


def label_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.label_catalogue(_obs(spark, data_dir))


def label_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.label_search(_obs(spark, data_dir))


def approx_distinct_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.approx_distinct_territories(_obs(spark, data_dir))


def label_modalities_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.label_modalities_split(_obs(spark, data_dir))


def harmonise_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.harmonise_labels(_obs(spark, data_dir), read_label_aliases(spark, data_dir))


def territory_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.territory_catalogue(read_territories(spark, data_dir))


def territory_search(spark: SparkSession, data_dir: str, text: str = "saint sur") -> DataFrame:
    """Territories whose code or name has every word of ``text`` at the start of a word."""
    return catalogue.territory_search(read_territories(spark, data_dir), text)


def default_territory(spark: SparkSession, data_dir: str, zone_type: str = "Commune", saved: str | None = None) -> DataFrame:
    """The territory that was saved, if the zone type has it, else its first by name."""
    return catalogue.default_territory(read_territories(spark, data_dir), zone_type, saved)


def territory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.territory_reconciliation(_obs(spark, data_dir), read_territories(spark, data_dir))


# ------------------------------------------------------------ geography


def _density(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.density_table(_obs(spark, data_dir), read_communes(spark, data_dir))


def density_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the density table and publish it as the new current version."""
    root = store.output_root(spark, f"density-{_tag(spark, data_dir)}")
    path = store.write_version(_density(spark, data_dir), root)
    return spark.read.parquet(path)


def density_map_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return geo.density_map_scale(_density(spark, data_dir).checkpoint())


def density_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density map table; the outlines with their properties are also written
    as one newline-delimited GeoJSON map folder.

    The density table (one row per commune and year) feeds the map rows and
    both scale bounds, so it is checkpointed once and the indicator file is
    scanned once. The map table is written once; the GeoJSON folder and the
    returned table both read that written version.
    """
    checkpoint_dir(spark)
    density = _density(spark, data_dir).checkpoint()
    table = geo.density_choropleth(density, read_boundaries(spark, data_dir))
    tag = _tag(spark, data_dir)
    written = spark.read.parquet(
        store.write_version(table, store.output_root(spark, f"density-map-table-{tag}"))
    )
    lines = geojson.feature_lines(written, ["code", "dep", "nom", "densite", "densite_clamped", "is_secret"])
    store.write_version(lines, store.output_root(spark, f"density-map-{tag}"), fmt="text")
    return written.drop("geometry_type", "coordinates")


def poverty_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    table = geo.poverty_choropleth(_obs(spark, data_dir), read_boundaries(spark, data_dir))
    return table.drop("geometry_type", "coordinates")


def top_density_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.top_density_communes(_density(spark, data_dir))


def approx_density_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.approx_density_quantiles(_density(spark, data_dir))


def health_access(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """For every commune and health profession the nearest commune that has one, in ``year``."""
    return access.health_access(_obs(spark, data_dir), read_communes(spark, data_dir), year)


def commune_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.commune_centroids(read_boundaries(spark, data_dir))


def centres_in_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outlines in which each commune centre lies, to find misplaced ones before maps are drawn."""
    return placement.centres_in_outlines(read_communes(spark, data_dir), read_boundaries(spark, data_dir))


def departement_outline_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.departement_outline_match(read_boundaries(spark, data_dir))


def boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.boundary_coverage(
        _obs(spark, data_dir), read_communes(spark, data_dir), read_boundaries(spark, data_dir)
    )


def departement_map_files(spark: SparkSession, data_dir: str, departement: str | None = None) -> DataFrame:
    """Write one GeoJSON map file per département, or for one only; return the features.

    Every run is a new version that replaces the previous files as a whole. One
    département has versions of its own, beside those of all.
    """
    table = geo.departement_maps(_obs(spark, data_dir), read_communes(spark, data_dir), read_boundaries(spark, data_dir), departement)
    checkpoint_dir(spark)
    table = table.checkpoint()
    properties = [c for c in table.columns if c not in ("geometry_type", "coordinates")]
    geojson.write_collections(table, departement_map_root(spark, data_dir, departement), "dep", "code", properties)
    return table.select(*properties)


def departement_map_root(spark: SparkSession, data_dir: str, departement: str | None = None) -> str:
    """Folder of the versions that :func:`departement_map_files` writes."""
    return store.output_root(spark, f"departement-maps-{departement or 'all'}-{_tag(spark, data_dir)}")


def light_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one newline-delimited GeoJSON folder per layer; return the rows."""
    light = geo.light_boundaries(read_boundaries(spark, data_dir))
    root = store.output_root(spark, f"light-boundaries-{_tag(spark, data_dir)}")
    feats = light.select(
        "layer",
        F.concat(
            F.lit('{"type":"Feature","properties":'),
            F.to_json(F.struct("code")),
            F.lit(',"geometry":'),
            F.col("geometry"),
            F.lit("}"),
        ).alias("value"),
    )
    store.write_version(feats, root, partition_by=["layer"], fmt="text")
    return light


# ------------------------------------------------------------ cube and quality


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered file into a clean cube, quarantining rows without a
    full key, and return the committed cube."""
    raw = _obs(spark, data_dir)
    root = store.output_root(spark, f"cube-{_tag(spark, data_dir)}")
    store.write_version(ingest.rejected_rows(raw), root + "-rejected")
    ingest.write_cube_batch(ingest.delivered_cells(raw), root)
    return ingest.read_cube(spark, root)


def merge_release(spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Build the cube from rows released before ``cutoff`` and merge the later
    rows as a new release; return the merged cube."""
    raw = _obs(spark, data_dir)
    c = utc_instant(cutoff)
    root = os.path.join(
        store.output_root(spark, "merge"), f"{_tag(spark, data_dir)}-{store.new_version_id()}"
    )
    ingest.write_cube_batch(ingest.delivered_cells(raw.where(F.col("release_ts") < c)), root)
    ingest.merge_release(spark, root, raw.where(F.col("release_ts") >= c), release_id="release-1")
    return ingest.read_cube(spark, root)


def cube_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.cube_as_of(_obs(spark, data_dir))


def quarantine_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ingest.quarantine_bad_values(_obs(spark, data_dir))
    path = store.write_version(rows, store.output_root(spark, f"quarantine-{_tag(spark, data_dir)}"))
    return spark.read.parquet(path)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.data_quality_summary(_obs(spark, data_dir))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.release_diff(_obs(spark, data_dir))


def departement_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.departement_consistency(_obs(spark, data_dir))


def series_break_alerts(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Values to look at before publishing: they changed quite unlike the same indicator elsewhere."""
    return breaks.series_breaks(_obs(spark, data_dir), threshold)


# ------------------------------------------------------------ streaming

#: Bytes of new files in one micro-batch, about: as many as a small cluster reads at once.
STREAMED_AT_ONCE = 2**30


def _stream_paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Folders of the stream's progress and results: the same for every run on a folder."""
    run = f"{name}-{_tag(spark, data_dir)}"
    base = os.path.join(checkpoint_dir(spark), "streams", run)
    return os.path.join(base, "state"), store.output_root(spark, run)


def stream_observations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's observation files into the cube until caught up.

    A later run, also after a stop halfway, goes on with the files not yet ingested.
    """
    checkpoint, cube_root = _stream_paths(spark, "stream-ingest", data_dir)
    stream = streams.observation_stream(spark, data_dir, "observations*.parquet", max_bytes_per_trigger=STREAMED_AT_ONCE)
    q = streams.start_cube_ingest(stream, cube_root, checkpoint)
    q.awaitTermination()
    return ingest.read_cube(spark, cube_root)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dirt of the folder's observation files until caught up; restarts go on."""
    checkpoint, out_root = _stream_paths(spark, "stream-quality", data_dir)
    stream = streams.observation_stream(spark, data_dir, "observations*.parquet", max_bytes_per_trigger=STREAMED_AT_ONCE)
    q = streams.start_quality_counts(stream, out_root, checkpoint)
    q.awaitTermination()
    return store.read_latest(spark, out_root)


# ------------------------------------------------------------ model


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_label_aliases(spark, data_dir)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_matrix(_obs(spark, data_dir), _aliases(spark, data_dir))


def activity_gap_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.activity_gap_target(_obs(spark, data_dir), _aliases(spark, data_dir))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    # The matrix feeds the kept-feature count, the rows and both median maps:
    # checkpointed once, the indicator file is scanned and aggregated once.
    checkpoint_dir(spark)
    m = model.feature_matrix(_obs(spark, data_dir), _aliases(spark, data_dir)).checkpoint()
    return model.impute_features(m).long()


def _data(spark: SparkSession, data_dir: str, without_age: bool = False) -> model.ModelData:
    return model.model_data(_obs(spark, data_dir), _aliases(spark, data_dir), without_age)


def _tuning_root(spark: SparkSession, data_dir: str) -> str:
    return store.output_root(spark, f"random-forest-tuning-{_tag(spark, data_dir)}")


def _chosen_forest_settings(spark: SparkSession, data_dir: str) -> tuple[int, int] | None:
    """(trees, depth) chosen by the latest forest search on this input, if one ran."""
    root = _tuning_root(spark, data_dir)
    if store.latest_version_path(spark, root) is None:
        return None
    row = store.read_latest(spark, root).where("chosen").first()
    return (row.num_trees, row.max_depth) if row is not None else None


def _model_key(spark: SparkSession, data_dir: str) -> str:
    """Input folder plus a digest of the files the models learn from: a model
    saved for this folder is reused only while those files are unchanged."""
    inputs = [table_path(data_dir, "observations"), table_path(data_dir, "label_aliases")]
    return f"{store.full_path(spark, data_dir)}|{store.fingerprint(spark, inputs)}"


def _fit(spark, data_dir, data, kind, without_age=False):
    settings = _chosen_forest_settings(spark, data_dir) if kind == "random_forest" else None
    return model.fit_model(spark, data, kind, _model_key(spark, data_dir), without_age, settings)


def _scored(spark: SparkSession, data_dir: str, kind: str, without_age: bool = False,
            data: model.ModelData | None = None) -> DataFrame:
    data = data or _data(spark, data_dir, without_age)
    fitted = _fit(spark, data_dir, data, kind, without_age)
    preds = model.predictions(fitted, data)
    suffix = "-without-age" if without_age else ""
    root = store.output_root(spark, f"predictions-{kind}{suffix}-{_tag(spark, data_dir)}")
    return spark.read.parquet(store.write_version(preds, root))


def lasso_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "lasso")


def random_forest_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "random_forest")


def boosted_trees_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir, "boosted_trees")


def _all_predictions(spark, data_dir, data, without_age=False, kinds=tuple(model.MODELS)) -> dict[str, DataFrame]:
    return {k: model.predictions(_fit(spark, data_dir, data, k, without_age), data) for k in kinds}


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated forest search; the grid is written so that later forest
    fits on the same input take the chosen settings."""
    grid = model.tune_random_forest(_data(spark, data_dir))
    path = store.write_version(grid.coalesce(1), _tuning_root(spark, data_dir))
    return spark.read.parquet(path)


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return model.evaluate(_all_predictions(spark, data_dir, data), data.targets)


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    fitted = {k: _fit(spark, data_dir, data, k) for k in model.MODELS}
    return model.coefficient_importance(spark, fitted, data)


def top5_contributions_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return model.linear_contributions_top5(_fit(spark, data_dir, data, "lasso"), data)


def top5_contributions_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    parts = []
    for kind in ("random_forest", "boosted_trees"):
        t = model.tree_shapley_top5(_fit(spark, data_dir, data, kind), data)
        parts.append(t.select(F.lit(kind).alias("model"), "*"))
    return parts[0].unionByName(parts[1])


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir)
    return model.actual_vs_predicted(_all_predictions(spark, data_dir, data), data.targets)


def what_if_prediction(spark: SparkSession, data_dir: str,
                       feature: str = "REV_T1|Taux de pauvreté (%)", value: float = 10.0) -> DataFrame:
    data = _data(spark, data_dir)
    return model.what_if(_fit(spark, data_dir, data, "lasso"), data, feature, value)


def what_if_scenarios(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Predictions of all models before and after ``changes`` (geo, feature, value).

    Without ``changes``: poverty in communes above the median is brought to the median,
    with all other incomes and rates of the same table.
    """
    data = _data(spark, data_dir)
    fitted = {k: _fit(spark, data_dir, data, k) for k in model.MODELS}
    if changes is None:
        changes = model.scenario_changes(data, "REV_T1|Taux de pauvreté (%)", "REV_T1|")
    return model.what_if_scenarios(fitted, data, changes)


def ablation_without_age(spark: SparkSession, data_dir: str) -> DataFrame:
    full = _data(spark, data_dir)
    reduced = _data(spark, data_dir, without_age=True)
    e_full = model.evaluate(_all_predictions(spark, data_dir, full), full.targets)
    e_red = model.evaluate(_all_predictions(spark, data_dir, reduced, True), reduced.targets)
    return e_full.select("model", "n", F.col("rmse").alias("rmse_full")).join(
        e_red.select("model", F.col("rmse").alias("rmse_without_age")), "model"
    ).select(
        "model",
        "n",
        F.lit(len(full.features)).alias("n_features_full"),
        F.lit(len(reduced.features)).alias("n_features_without_age"),
        "rmse_full",
        "rmse_without_age",
    )


def predictions_without_age(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _data(spark, data_dir, without_age=True)
    parts = []
    for kind in ("lasso", "boosted_trees"):
        p = _scored(spark, data_dir, kind, True, data)
        parts.append(p.select(F.lit(kind).alias("model"), "geo", "predicted_gap"))
    return parts[0].unionByName(parts[1])


def prediction_map(spark: SparkSession, data_dir: str, kind: str = "lasso") -> DataFrame:
    data = _data(spark, data_dir)
    preds = model.predictions(_fit(spark, data_dir, data, kind), data)
    return model.prediction_map(preds, read_boundaries(spark, data_dir))


def prediction_by_departement(spark: SparkSession, data_dir: str, kind: str = "lasso") -> DataFrame:
    data = _data(spark, data_dir)
    avp = model.actual_vs_predicted(_all_predictions(spark, data_dir, data, kinds=[kind]), data.targets)
    return model.prediction_by_departement(avp, kind)


# ------------------------------------------------------------ materialise


def materialise_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every registered report, the density table and both map tables for all
    territories and publish each as its own committed table; return one row per
    table with its location and row count.

    The reports read a cube written for them once, each only its own source tables."""
    raw = _obs(spark, data_dir)
    root = store.output_root(spark, f"reports-{_tag(spark, data_dir)}")
    ingest.write_cube_batch(ingest.delivered_cells(raw), f"{root}/cube")
    paths = publication.refresh(spark, f"{root}/cube", root)
    checkpoint_dir(spark)
    density = geo.density_table(raw, read_communes(spark, data_dir)).checkpoint()
    outlines = read_boundaries(spark, data_dir)
    tables = {
        "density_table": density,
        "density_choropleth": geo.density_choropleth(density, outlines),
        "poverty_choropleth": geo.poverty_choropleth(raw, outlines),
    }
    paths |= {name: store.write_version(df, f"{root}/{name}") for name, df in tables.items()}
    produced = [(name, path, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(produced, "report string, path string, n_rows bigint")


def refresh_reports(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Publish the reports as of ``cutoff``, merge the later rows as a new release, write
    anew only the reports on tables it touches, and return every figure that changed."""
    raw, c = _obs(spark, data_dir), utc_instant(cutoff)
    root = f"{store.output_root(spark, 'refresh')}/{_tag(spark, data_dir)}-{store.new_version_id()}"
    ingest.write_cube_batch(ingest.delivered_cells(raw.where(F.col("release_ts") < c)), f"{root}/cube")
    before = publication.refresh(spark, f"{root}/cube", root)
    ingest.merge_release(spark, f"{root}/cube", raw.where(F.col("release_ts") >= c), release_id="release-1")
    return publication.changed_figures(spark, before, publication.refresh(spark, f"{root}/cube", root))


REPORT_JOBS = {name: report.rows for name, report in publication.PUBLISHED.items()}
