"""All reports of one territory, as a dashboard shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.plans.catalogue import default_territory
from terrastat.plans.reports import REPORTS, classify_by_rules, share_rules
from terrastat.session import checkpoint_dir

DOSSIER_REPORTS = [
    "family_composition",
    "families_by_children",
    "dwellings_by_rooms",
    "occupancy_index",
    "dwellings_by_period",
    "dwelling_type",
    "residence_one_year_before",
    "socio_professional_groups",
    "hotels_by_stars",
    "campings_by_stars",
    "schools_culture",
    "shops_by_type",
    "health_professions",
    "creations_by_sector",
    "legal_units_by_sector",
    "establishments_by_sector",
]


def territory_dossier(raw: DataFrame, territories: DataFrame, zone_type: str = "Commune",
                      saved: str | None = None, year: int | None = None) -> DataFrame:
    """Categories, counts and shares of all reports for the territory that a page opens on.

    The territory is the saved one of the zone type, else its first by name. Each report
    shows ``year``, or else its latest year with data. Categories come in the order of
    the report or, where it has none, from the largest to the smallest.

    The rows of the territory are read once, by a filter that reaches the scan, and all
    reports are computed together from them.
    """
    spark = raw.sparkSession
    chosen = default_territory(territories, zone_type, saved).first()
    geo = chosen["geo"] if chosen is not None else None
    tables = {REPORTS[name].id_tab for name in DOSSIER_REPORTS}
    rows = raw.where((F.col("geo") == F.lit(geo)) & (F.col("geo_object_label") == zone_type) & F.col("id_tab").isin(sorted(tables)))
    if year is not None:
        rows = rows.where(F.col("time_period") == year)
    checkpoint_dir(spark)
    rules = share_rules(spark).where(F.col("report").isin(DOSSIER_REPORTS))
    shares = classify_by_rules(rows.checkpoint(), rules)

    by_report = Window.partitionBy("report")
    shares = shares.withColumn("latest", F.max("time_period").over(by_report)).where("time_period = latest")
    fixed = F.col("report").isin([name for name in DOSSIER_REPORTS if REPORTS[name].with_ord])
    order = [F.when(fixed, F.col("ord")), F.when(~fixed, F.col("total_groupe")).desc(), F.col("category")]
    return shares.select(
        "geo",
        "geo_object_label",
        "report",
        "time_period",
        F.row_number().over(by_report.orderBy(*order)).alias("position"),
        "category",
        "total_groupe",
        "part_groupe",
        F.format_string("%.1f %%", "part_groupe").alias("part_texte"),
    ).orderBy("report", "position")
