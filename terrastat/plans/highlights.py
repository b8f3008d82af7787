"""What sets a commune apart from its département."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.functions.values import departement_of
from terrastat.plans.reports import REPORTS, classify_by_rules, share_rules
from terrastat.session import checkpoint_dir

HIGHLIGHT_REPORTS = [
    "family_composition",
    "families_by_children",
    "dwellings_by_rooms",
    "occupancy_index",
    "dwellings_by_period",
    "dwelling_type",
    "residence_one_year_before",
    "socio_professional_groups",
]


def territory_highlights(raw: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` shares of each commune that differ most from those of its département.

    Both are compared in the latest year in which the report has a total for both, and in
    categories with a count on both sides, since a missing one may be secret.
    """
    spark = raw.sparkSession
    rows = raw.where(
        F.col("id_tab").isin(sorted({REPORTS[name].id_tab for name in HIGHLIGHT_REPORTS}))
        & F.col("geo_object_label").isin("Commune", "Département")
    )
    checkpoint_dir(spark)
    shares = classify_by_rules(rows, share_rules(spark).where(F.col("report").isin(HIGHLIGHT_REPORTS)))
    shares = shares.where("total > 0").checkpoint()
    counted = F.when(F.col("total_groupe") > 0, F.struct("category", "part_groupe"))
    around = shares.where("geo_object_label = 'Département'").groupBy(F.col("geo").alias("dep"), "report", "time_period").agg(
        F.map_from_entries(F.collect_list(counted)).alias("parts")
    )
    own = shares.where("geo_object_label = 'Commune'").withColumn("dep", departement_of("geo"))
    latest = F.max("time_period").over(Window.partitionBy("geo", "report"))
    both = own.join(around, ["dep", "report", "time_period"]).withColumn("latest", latest).where("time_period = latest and total_groupe > 0")
    gaps = both.select(
        "geo", "report", "time_period", "category", F.col("part_groupe").alias("part_commune"),
        F.col("parts")[F.col("category")].alias("part_departement"),
    ).withColumn("ecart", F.col("part_commune") - F.col("part_departement"))
    size = F.round(F.abs("ecart"), 6)
    order = Window.partitionBy("geo").orderBy(size.desc(), "report", "category")
    ranked = gaps.where(size > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("geo", "rank", "report", "time_period", "category", "part_commune", "part_departement", "ecart")
