"""Catalogues of labels and territories, search and selector defaults.

These are the discovery queries of the dashboards: which labels a source
table offers, which territories exist and under which name, what a search box
returns, and which territory a report opens on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.operators.ranks import numbered

TERRITORY = ["geo", "geo_object_label"]
LABEL_KEY = ["id_tab", "tab_measure", "tab_measure_label"]

# Separator between measure and modalities (space, en dash, space) and between
# modalities (space, x, space) in delivered labels.
MEASURE_SEPARATOR = " – "
MODALITY_SEPARATOR = " x "


def label_catalogue(raw: DataFrame) -> DataFrame:
    """Every label of every table: years present, rows, distinct territories.

    All rows count (repeats included); labels differ by case, blanks and
    Unicode form exactly as delivered.
    """
    return raw.groupBy(*LABEL_KEY).agg(
        F.min("time_period").alias("first_year"),
        F.max("time_period").alias("last_year"),
        F.count_distinct("time_period").alias("n_years"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("geo", "geo_object_label").alias("n_territories"),
    )


def label_search(raw: DataFrame, text: str = "enfant") -> DataFrame:
    """Catalogue rows whose label contains ``text``, ignoring case only.

    The predicate is on a grouping column, so it is evaluated before the
    aggregation and only matching labels are counted.
    """
    hit = F.lower(F.col("tab_measure_label")).contains(text.lower())
    return label_catalogue(raw.where(hit))


def approx_distinct_territories(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Row count and estimated distinct territories per table and label.

    HyperLogLog++ sketches are merged map-side, so a label held by a third of
    all rows costs one small sketch per task, not one overloaded group.
    """
    territory = F.concat_ws("\u0001", "geo", "geo_object_label")
    g = raw.groupBy("id_tab", "tab_measure_label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(territory, rsd).alias("_approx"),
    )
    approx = F.least(F.greatest(F.col("_approx"), F.lit(1)), F.col("n_rows"))
    return g.select("id_tab", "tab_measure_label", "n_rows", approx.alias("approx_territories"))


def label_modalities_split(raw: DataFrame) -> DataFrame:
    """Split each distinct label into its measure and its list of modalities."""
    labels = raw.select("id_tab", "tab_measure_label").distinct()
    lab = F.col("tab_measure_label")
    pos = F.locate(MEASURE_SEPARATOR, lab)
    rest = F.expr(f"substr(tab_measure_label, instr(tab_measure_label, '{MEASURE_SEPARATOR}') + 3)")
    modalities = F.when(pos > 0, F.split(rest, MODALITY_SEPARATOR, -1)).otherwise(
        F.array().cast("array<string>")
    )
    return labels.select(
        "id_tab",
        "tab_measure_label",
        F.when(pos > 0, F.substring_index(lab, MEASURE_SEPARATOR, 1)).otherwise(lab).alias("measure"),
        modalities.alias("modalities"),
    ).withColumn("n_modalities", F.size("modalities").cast("int"))


def alias_map(aliases: DataFrame) -> DataFrame:
    """(id_tab, label_2023) -> label_2022, one row per new wording.

    The alias table is a short dictionary of wording changes. No broadcast is
    forced: adaptive execution broadcasts it after measuring its size, and
    falls back to a shuffled join if a release renames many labels.
    """
    return aliases.groupBy("id_tab", F.col("label_2023").alias("tab_measure_label")).agg(
        F.min("label_2022").alias("label_2022")
    )


def harmonise(cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace 2023 wordings by their 2022 wording (exact match, same table)."""
    m = alias_map(aliases)
    return cells.join(m, ["id_tab", "tab_measure_label"], "left").withColumn(
        "tab_measure_label", F.coalesce(F.col("label_2022"), F.col("tab_measure_label"))
    ).drop("label_2022")


def harmonise_labels(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every delivered label with the single wording used across releases."""
    labels = raw.groupBy("id_tab", "tab_measure_label").agg(F.count(F.lit(1)).alias("n_rows"))
    m = alias_map(aliases)
    j = labels.join(m, ["id_tab", "tab_measure_label"], "left")
    harmonised = F.coalesce(F.col("label_2022"), F.col("tab_measure_label"))
    return j.select(
        "id_tab",
        "tab_measure_label",
        harmonised.alias("harmonised_label"),
        (harmonised != F.col("tab_measure_label")).alias("changed"),
        "n_rows",
    )


# -------------------------------------------------------------- territories


def territory_names(territories: DataFrame) -> DataFrame:
    """One name per territory: trimmed, of several the smallest in binary order, null if none is filled."""
    name = F.nullif(F.trim(F.col("geo_label")), F.lit(""))
    return territories.where(F.col("geo").isNotNull()).groupBy(*TERRITORY).agg(
        F.min(name).alias("geo_label")
    )


def territory_catalogue(territories: DataFrame) -> DataFrame:
    """One name per territory and its rank by name, then code, within its zone type."""
    order = [F.col("geo_label").asc_nulls_last(), F.col("geo").asc()]
    ranked = numbered(territory_names(territories), "geo_object_label", order)
    return ranked.select(*TERRITORY, "geo_label", F.col("rank").cast("int").alias("rank"))


def _java_literal(term: str) -> str:
    """Escape a search term for a Java regular expression."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in term)


def word_start_pattern(term: str) -> str:
    """Case-insensitive: the term at the start of the text or right after a
    character that is neither a letter nor '-'."""
    return r"(?iu)(?:^|[^\p{L}-])" + _java_literal(term)


def territory_search(territories: DataFrame, q: str = "saint sur") -> DataFrame:
    """Territories whose code or name has every term of ``q`` at a word start."""
    cat = territory_catalogue(territories)
    terms = q.split()
    if not terms:
        return cat.where(F.lit(False))
    cond = None
    for term in terms:
        p = word_start_pattern(term)
        hit = F.col("geo").rlike(p) | F.coalesce(F.col("geo_label").rlike(p), F.lit(False))
        cond = hit if cond is None else cond & hit
    return cat.where(cond)


def default_territory(
    territories: DataFrame, zone_type: str = "Commune", saved: str | None = None
) -> DataFrame:
    """The saved territory of the zone type if it exists, else the first by name."""
    names = territory_names(territories.where(F.col("geo_object_label") == zone_type))
    order = [F.col("geo_label").asc_nulls_last(), F.col("geo")]
    if saved is not None:
        order.insert(0, F.when(F.col("geo") == saved, F.lit(0)).otherwise(F.lit(1)))
    return names.orderBy(*order).limit(1).select(*TERRITORY, "geo_label")


def territory_reconciliation(raw: DataFrame, territories: DataFrame) -> DataFrame:
    """Territories with values versus the delivered list, both ways."""
    seen = raw.select(*TERRITORY).distinct().withColumn("in_observations", F.lit(True))
    cat = territories.groupBy(*TERRITORY).agg(
        F.count(F.lit(1)).alias("n_catalogue_rows"),
        F.count_distinct(F.trim(F.col("geo_label"))).alias("n_catalogue_names"),
    ).withColumn("in_catalogue", F.lit(True))
    j = seen.join(cat, TERRITORY, "full_outer")
    return j.select(
        *TERRITORY,
        F.coalesce("in_observations", F.lit(False)).alias("in_observations"),
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
        F.coalesce("n_catalogue_rows", F.lit(0)).cast("bigint").alias("n_catalogue_rows"),
        F.coalesce("n_catalogue_names", F.lit(0)).cast("bigint").alias("n_catalogue_names"),
    )
