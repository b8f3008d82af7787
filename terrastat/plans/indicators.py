"""Indicator reports other than category shares: series, key figures, growth,
two-axis breakdowns, ranks and correlations, all for every territory at once.

Every function takes delivered observation rows (or the clean cube, which
gives the same result) and applies the current-cell rule before computing.
Filters on cell-key columns (table, label, year, zone type, code prefix) are
applied before the per-cell choice so that they reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.functions.values import departement_of
from terrastat.operators.cells import cells_of, has_full_key, parse_observations, values_of
from terrastat.operators.classify import Classifier, category_column
from terrastat.operators.ranks import whole_parts
from terrastat.operators.shares import GROUP, guarded_share
from terrastat.plans.reports import (
    EMPLOYMENT_GROUPS,
    EMPLOYMENT_STATUS,
    LEGAL_FORMS,
    REPORTS,
    share_report,
)

TERRITORY = ["geo", "geo_object_label"]

# ------------------------------------------------------------------ pyramid

# Sex and the seven age bands of the pyramid: label fragment, band name.
SEXES = ["Homme", "Femme"]
AGE_BANDS = [
    ("Moins de 15 ans", "moins de 15 ans"),
    ("15-24 ans", "15 à 24 ans"),
    ("25-39 ans", "25 à 39 ans"),
    ("40-54 ans", "40 à 54 ans"),
    ("55-64 ans", "55 à 64 ans"),
    ("65-79 ans", "65 à 79 ans"),
    ("80 ans et plus", "80 ans"),
]
SEX_RULES = Classifier.of("contains", [("Homme", "homme"), ("Femme", "femme")])
AGE_RULES = Classifier.of("contains", AGE_BANDS)


def age_pyramid(raw: DataFrame, year: int = 2022, id_tab: str | None = None) -> DataFrame:
    """Population by sex and age band with shares within sex, every territory.

    Cells of every table whose label starts with 'Population' count (a label
    present in two tables counts twice), unless ``id_tab`` narrows the scan.
    One aggregation per territory-year with one conditional sum per
    (sex, band): a single shuffle, the within-sex totals in the same row.
    """
    src = raw.where(
        F.col("tab_measure_label").startswith("Population") & (F.col("time_period") == year)
    )
    cells = values_of(src, id_tab) if id_tab else values_of(src)
    c = cells.select(
        *GROUP,
        category_column(SEX_RULES).alias("sexe"),
        category_column(AGE_RULES).alias("tranche_age"),
        "obs_value",
    ).where(F.col("sexe").isNotNull() & F.col("tranche_age").isNotNull())
    combos = [(s, b, i + 1) for s in SEXES for i, (b, _) in enumerate(AGE_BANDS)]
    aggs = []
    for k, (s, b, _) in enumerate(combos):
        hit = (F.col("sexe") == s) & (F.col("tranche_age") == b)
        aggs.append(F.sum(F.when(hit, F.col("obs_value"))).alias(f"_s{k}"))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"_n{k}"))
    wide = c.groupBy(*GROUP).agg(*aggs)
    sums = [F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) for k in range(len(combos))]
    sex_total = {}
    for s in SEXES:
        parts = [sums[k] for k, (s2, _, _) in enumerate(combos) if s2 == s]
        tot = parts[0]
        for p in parts[1:]:
            tot = tot + p
        sex_total[s] = tot
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("sexe"),
                F.lit(b).alias("tranche_age"),
                F.lit(o).alias("ord"),
                sums[k].alias("population_exacte"),
                guarded_share(sums[k], sex_total[s], 1.0).alias("part_locale"),
                F.col(f"_n{k}").alias("_n"),
            )
            for k, (s, b, o) in enumerate(combos)
        ]
    )
    out = wide.select(*GROUP, F.inline(entries)).where(F.col("_n") > 0)
    return out.select(
        *GROUP,
        "sexe",
        "tranche_age",
        F.col("ord").cast("int").alias("ord"),
        "population_exacte",
        "part_locale",
        F.when(F.col("sexe") == "Homme", -F.col("part_locale"))
        .otherwise(F.col("part_locale"))
        .alias("valeur_signee"),
    )


def age_structure_change(raw: DataFrame, first: int = 2016, last: int = 2022) -> DataFrame:
    """Population by sex and age in two years, in whole persons that add up, and its change.

    Labels without a sex count as 'Total', those without an age band as 'Autre'. A
    category without any known value in a year has no population and no change. ``axe``
    is the bound of a symmetric axis on which all changes of the territory fit.
    """
    cells = values_of(raw.where(F.col("time_period").isin(first, last)), "POP_T3")
    group = [*TERRITORY, "sexe", "tranche_age"]
    counts = cells.select(
        *GROUP,
        category_column(replace(SEX_RULES, default="Total")).alias("sexe"),
        category_column(replace(AGE_RULES, default="Autre")).alias("tranche_age"),
        "obs_value",
    ).groupBy(*group, "time_period").agg(F.sum("obs_value").alias("exact"))
    whole = whole_parts(counts, GROUP, "exact", ["sexe", "tranche_age"], "persons")
    of_year = lambda year: F.max(F.when(F.col("time_period") == year, F.col("persons")))
    both = whole.groupBy(*group).agg(of_year(first).alias("population_y0"), of_year(last).alias("population_y1"))
    both = both.withColumn("evolution", F.col("population_y1") - F.col("population_y0"))
    return both.withColumn("axe", symmetric_bound(F.col("evolution"), TERRITORY))


def symmetric_bound(value: Column, group: list[str], room: float = 1.05) -> Column:
    """Bound of an axis from minus to plus it that holds all values of a group, with some room."""
    return F.lit(room) * F.max(F.abs(value)).over(Window.partitionBy(*group))


# --------------------------------------------------------------- employment

STATUSES = [("Avec Emploi", True), ("Sans Emploi", False)]


def employment_by_group(raw: DataFrame) -> DataFrame:
    """People with and without a job per socio-professional group.

    The label is folded (case, accents, apostrophes); the activity status and
    the group are two first-match classifiers on it. Per territory, year and
    group: the 'Total' and 'Occupé' sums in one aggregation, then two rows
    (with a job = occupied; without = total - occupied) and their share of
    the total.
    """
    cells = values_of(raw, "EMP_T3")
    c = cells.select(
        *GROUP,
        category_column(EMPLOYMENT_GROUPS).alias("csp"),
        category_column(EMPLOYMENT_STATUS).alias("act"),
        "obs_value",
    ).where(F.col("csp").isNotNull() & F.col("act").isNotNull())
    groups = EMPLOYMENT_GROUPS.categories
    aggs = []
    for i, g in enumerate(groups):
        is_g = F.col("csp") == g
        aggs.append(F.sum(F.when(is_g & (F.col("act") == "Total"), F.col("obs_value"))).alias(f"_t{i}"))
        aggs.append(F.sum(F.when(is_g & (F.col("act") == "Occupé"), F.col("obs_value"))).alias(f"_o{i}"))
        aggs.append(F.count(F.when(is_g, F.lit(1))).alias(f"_n{i}"))
    wide = c.groupBy(*GROUP).agg(*aggs)
    entries = []
    for i, g in enumerate(groups):
        total = F.coalesce(F.col(f"_t{i}"), F.lit(0.0))
        occ = F.coalesce(F.col(f"_o{i}"), F.lit(0.0))
        for statut, with_job in STATUSES:
            pop = occ if with_job else total - occ
            entries.append(
                F.struct(
                    F.lit(g).alias("csp"),
                    F.lit(statut).alias("statut"),
                    pop.alias("population_exacte"),
                    F.when(total > 0, pop / total).otherwise(F.lit(0.0)).alias("part_locale"),
                    F.col(f"_n{i}").alias("_n"),
                )
            )
    return (
        wide.select(*GROUP, F.inline(F.array(*entries)))
        .where(F.col("_n") > 0)
        .select(*GROUP, "csp", "statut", "population_exacte", "part_locale")
    )


# ------------------------------------------------------------------- series

BIRTHS_DEATHS = ["Nombre de naissances vivantes", "Nombre de décès"]


def births_deaths_series(raw: DataFrame) -> DataFrame:
    """Yearly births and deaths, each year's share of the territory's total
    over all years and both series."""
    cells = values_of(raw.where(F.col("tab_measure_label").isin(BIRTHS_DEATHS)), "RFD_G1")
    per = cells.groupBy(*GROUP, "tab_measure_label").agg(
        F.coalesce(F.sum("obs_value"), F.lit(0.0)).alias("total_groupe")
    )
    total = F.sum("total_groupe").over(Window.partitionBy(*TERRITORY))
    return per.select(
        *GROUP, "tab_measure_label", "total_groupe", total.alias("total")
    ).withColumn("part_groupe", guarded_share(F.col("total_groupe"), F.col("total")))


def table_series(raw: DataFrame, id_tab: str) -> DataFrame:
    """Every current cell of one table: label as delivered and its value."""
    return values_of(raw, id_tab).select(
        *GROUP, "tab_measure_label", F.col("obs_value").alias("value")
    )


def voters_series(raw: DataFrame) -> DataFrame:
    """Registered voters per election and year for every territory."""
    return table_series(raw, "REU")


def establishment_creation_series(raw: DataFrame) -> DataFrame:
    """Yearly new establishments for every territory."""
    return table_series(raw, "DEN_G2")


def creations_by_legal_form(raw: DataFrame) -> DataFrame:
    """Yearly new legal units by legal form; 'Ensemble' is kept beside its parts."""
    cells = values_of(raw, "DEN_G1")
    return (
        cells.select(
            *GROUP,
            "tab_measure_label",
            category_column(LEGAL_FORMS).alias("forme"),
            F.col("obs_value").alias("value"),
        )
        .where(F.col("forme").isNotNull())
    )


# -------------------------------------------------------------- key figures

KPI_CELLS = {
    "population_2022": ("POP_T0", "Population", 2022),
    "population_2016": ("POP_T0", "Population", 2016),
    "mean_net_wage_2023": ("SAL_G1", "Salaire net EQTP mensuel moyen", 2023),
    "new_legal_units_2025": ("DEN_G1", "Nombre de nouvelles unités légales enregistrées", 2025),
}


def _cell_is(id_tab: str, label: str, year: int) -> Column:
    return (
        (F.col("id_tab") == id_tab)
        & (F.col("tab_measure_label") == label)
        & (F.col("time_period") == year)
    )


def growth_pct(new: Column, old: Column, decimals: int | None = None) -> Column:
    """(new / old - 1) * 100, null when either is null or old is 0."""
    g = F.when(old != 0, (new / old - F.lit(1.0)) * F.lit(100.0))
    return F.round(g, decimals) if decimals is not None else g


def kpi_cards(raw: DataFrame) -> DataFrame:
    """Key figures per territory from one scan: the four cells are selected
    together and pivoted by conditional aggregation."""
    wanted = None
    for spec in KPI_CELLS.values():
        cond = _cell_is(*spec)
        wanted = cond if wanted is None else wanted | cond
    cells = values_of(raw.where(wanted))
    aggs = [
        F.max(F.when(_cell_is(*spec), F.col("obs_value"))).alias(name)
        for name, spec in KPI_CELLS.items()
    ]
    k = cells.groupBy(*TERRITORY).agg(*aggs)
    return k.select(
        *TERRITORY,
        "population_2022",
        "population_2016",
        growth_pct(F.col("population_2022"), F.col("population_2016"), 1).alias("growth_pct"),
        "mean_net_wage_2023",
        "new_legal_units_2025",
    )


def indicator_growth(raw: DataFrame, y0: int = 2016, y1: int = 2022) -> DataFrame:
    """Growth of every indicator of every territory between two years."""
    cells = values_of(raw.where(F.col("time_period").isin([y0, y1])))
    key = [*TERRITORY, "id_tab", "tab_measure_label"]
    tp = F.col("time_period")
    g = cells.groupBy(*key).agg(
        F.count(F.when(tp == y0, F.lit(1))).alias("_n0"),
        F.count(F.when(tp == y1, F.lit(1))).alias("_n1"),
        F.max(F.when(tp == y0, F.col("obs_value"))).alias("value_y0"),
        F.max(F.when(tp == y1, F.col("obs_value"))).alias("value_y1"),
    )
    return g.where((F.col("_n0") > 0) & (F.col("_n1") > 0)).select(
        *key, "value_y0", "value_y1", growth_pct(F.col("value_y1"), F.col("value_y0")).alias("growth_pct")
    )


def latest_value_per_territory(raw: DataFrame) -> DataFrame:
    """Value of the most recent year of every territory and indicator.

    The current-cell rule and the latest-year choice fuse into one ordered
    maximum per (territory, table, label): year first, then release, then
    value, so a single aggregation with map-side combining does both.
    """
    parsed = parse_observations(raw).where(has_full_key(raw))
    w = F.max(F.struct("time_period", "release_ts", "obs_value")).alias("w")
    return parsed.groupBy(*TERRITORY, "id_tab", "tab_measure_label").agg(w).select(
        *TERRITORY,
        "id_tab",
        "tab_measure_label",
        F.col("w.time_period").alias("latest_year"),
        F.col("w.obs_value").alias("value"),
    )


def area_slice(raw: DataFrame, area: str = "44", id_tab: str = "REV_T1", year: int = 2023) -> DataFrame:
    """Commune cells of one table and year inside one département (code prefix)."""
    src = raw.where(
        (F.col("geo_object_label") == "Commune")
        & F.col("geo").startswith(area)
        & (F.col("id_tab") == id_tab)
        & (F.col("time_period") == year)
    )
    return cells_of(src).select(
        "geo", "geo_label", "tab_measure_label", F.col("obs_value").alias("value")
    )


def population_rank(raw: DataFrame, year: int = 2022) -> DataFrame:
    """Communes ranked by population within their département, with shares.

    The input is one cell per commune (one label, one year), so a département
    window holds at most its communes.
    """
    src = raw.where(
        _cell_is("POP_T0", "Population", year) & (F.col("geo_object_label") == "Commune")
    )
    c = values_of(src).where(F.col("obs_value").isNotNull()).select(
        "geo", departement_of("geo").alias("dep"), F.col("obs_value").alias("population")
    )
    by_dep = Window.partitionBy("dep")
    return c.select(
        "geo",
        "dep",
        "population",
        F.rank().over(by_dep.orderBy(F.desc("population"))).cast("int").alias("rank_in_dep"),
        F.count(F.lit(1)).over(by_dep).alias("n_in_dep"),
        guarded_share(F.col("population"), F.sum("population").over(by_dep)).alias("share_of_dep"),
    )


POVERTY_RATE = "Taux de pauvreté (%)"
MEDIAN_INCOME = "Médiane du revenu disponible par unité de consommation (€)"


def poverty_income_correlation(raw: DataFrame, year: int = 2023) -> DataFrame:
    """Per département, Pearson correlation across communes of poverty rate
    and median income (null below three communes or without variance)."""
    src = raw.where(
        (F.col("id_tab") == "REV_T1")
        & (F.col("time_period") == year)
        & (F.col("geo_object_label") == "Commune")
        & F.col("tab_measure_label").isin([POVERTY_RATE, MEDIAN_INCOME])
    )
    cells = values_of(src)
    lab = F.col("tab_measure_label")
    per = cells.groupBy("geo").agg(
        F.max(F.when(lab == POVERTY_RATE, F.col("obs_value"))).alias("x"),
        F.max(F.when(lab == MEDIAN_INCOME, F.col("obs_value"))).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = per.groupBy(departement_of("geo").alias("dep")).agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "y").alias("_r"),
        F.stddev_samp("x").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    r = F.greatest(F.least(F.col("_r"), F.lit(1.0)), F.lit(-1.0))
    ok = (F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return g.select("dep", "n", F.when(ok, r).alias("pearson_r"))


def share_change_between_censuses(raw: DataFrame, y0: int = 2016, y1: int = 2022) -> DataFrame:
    """Change of each family type's share between two census years."""
    shares = share_report(raw.where(F.col("time_period").isin([y0, y1])), REPORTS["family_composition"])
    tp = F.col("time_period")
    g = shares.groupBy(*TERRITORY, "category").agg(
        F.max(F.when(tp == y0, F.col("part_groupe"))).alias("part_2016"),
        F.max(F.when(tp == y1, F.col("part_groupe"))).alias("part_2022"),
    )
    return g.withColumn("change_pp", F.col("part_2022") - F.col("part_2016"))


def column_names(labels: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each label, distinct without regard to case.

    Of labels that differ by case only, the first in code-point order keeps its text
    and the others get a number, as file formats compare column names without case.
    """
    used, names = {t.lower() for t in [*taken, *labels]}, {}
    seen = {t.lower() for t in taken}
    for label in sorted(labels):
        name, number = label, 1
        while name.lower() in seen or (number > 1 and name.lower() in used):
            number += 1
            name = f"{label} ({number})"
        seen.add(name.lower())
        names[label] = name
    return names


def indicator_wide(raw: DataFrame, id_tab: str = "POP_T0") -> DataFrame:
    """One row per territory and year, one column per delivered label of one table.

    The column list is the table's label dictionary, read first so the pivot does
    not need its own distinct pass. See :func:`column_names` for labels that
    differ by case only.
    """
    cells = values_of(raw, id_tab)
    labels = [r[0] for r in cells.select("tab_measure_label").distinct().collect()]
    names = column_names(labels, GROUP)
    renamed = {label: name for label, name in names.items() if label != name}
    if renamed:
        cells = cells.replace(renamed, subset=["tab_measure_label"])
    return cells.groupBy(*GROUP).pivot("tab_measure_label", sorted(names.values())).agg(F.first("obs_value"))


__all__ = [
    "age_pyramid",
    "area_slice",
    "births_deaths_series",
    "creations_by_legal_form",
    "employment_by_group",
    "establishment_creation_series",
    "indicator_growth",
    "indicator_wide",
    "kpi_cards",
    "latest_value_per_territory",
    "population_rank",
    "poverty_income_correlation",
    "share_change_between_censuses",
    "shares_known",
    "voters_series",
]
