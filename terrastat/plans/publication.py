"""The published reports: stored tables that follow the cube, and the figures that changed in them.

A report is stored under an id made from the folders of the cube that hold its source
tables. A release that is merged into the cube gives new folders to the tables it touches
only, so a refresh writes just the reports on these; all others are found as they are.
What belongs together is listed in a table of publications, written last: a refresh that
stopped goes on where it was, and readers see the old publication until then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators.shares import GROUP
from terrastat.plans import indicators, reports
from terrastat.plans.ingest import read_cube, table_folders
from terrastat.sources import store

FIGURE_KEY = ["report", "geo", "geo_object_label", "time_period", "category", "detail"]
#: Numbers that differ by no more are equal: sums may add up in another order.
SAME = 1e-6
#: Reports written at the same time; most are too small to fill a cluster alone.
AT_ONCE = 4


@dataclass(frozen=True)
class Published:
    """A report, the source tables it reads (none named: all), and the columns with its figures."""

    rows: Callable[[DataFrame], DataFrame]
    tables: tuple[str, ...] = ()
    category: str = "tab_measure_label"
    detail: str | None = None
    value: str = "value"
    part: str | None = None


def _share(name: str) -> Published:
    report = reports.REPORTS[name]
    part = "part_groupe" if report.with_share else None
    return Published(lambda raw: reports.share_report(raw, report), (report.id_tab,), "category", None, "total_groupe", part)


PUBLISHED = {name: _share(name) for name in reports.REPORTS} | {
    "tourism_page": Published(
        reports.tourism_page, tuple(t for t, _ in reports.TOURISM_TABLES), "category", "id_tab", "total_groupe", "part_groupe"),
    "age_pyramid": Published(indicators.age_pyramid, (), "tranche_age", "sexe", "population_exacte", "part_locale"),
    "employment_by_group": Published(indicators.employment_by_group, ("EMP_T3",), "csp", "statut", "population_exacte", "part_locale"),
    "births_deaths_series": Published(indicators.births_deaths_series, ("RFD_G1",), value="total_groupe", part="part_groupe"),
    "voters_series": Published(indicators.voters_series, ("REU",)),
    "creations_by_legal_form": Published(indicators.creations_by_legal_form, ("DEN_G1",), detail="forme"),
    "establishment_creation_series": Published(indicators.establishment_creation_series, ("DEN_G2",)),
    "kpi_cards": Published(indicators.kpi_cards, tuple(sorted({t for t, _, _ in indicators.KPI_CELLS.values()}))),
}


def figures(name: str, rows: DataFrame) -> DataFrame:
    """The rows of a published report in one form for all: :data:`FIGURE_KEY`, ``value`` and ``part``.

    A report without a second division has an empty ``detail``. Each key figure is a
    category; its year is the one in its name, and growth has that of its last census.
    """
    report = PUBLISHED[name]
    if name == "kpi_cards":
        year = lambda c: int(c[-4:]) if c[-4:].isdigit() else 2022
        cards = [c for c in rows.columns if c not in GROUP]
        each = [F.struct(F.lit(year(c)).alias("time_period"), F.lit(c).alias("label"), F.col(c).alias("value")) for c in cards]
        rows = rows.select("geo", "geo_object_label", F.inline(F.array(*each))).withColumnRenamed("label", report.category)
    return rows.select(
        F.lit(name).alias("report"), *GROUP, F.col(report.category).alias("category"),
        (F.col(report.detail) if report.detail else F.lit("")).alias("detail"),
        F.col(report.value).alias("value"), (F.col(report.part) if report.part else F.lit(None).cast("double")).alias("part"),
    )


def refresh(spark: SparkSession, cube_root: str, root: str) -> dict[str, str]:
    """Bring the reports under ``root`` up to date with the cube; return the folder of each."""
    folders = table_folders(spark, cube_root)
    cube = read_cube(spark, cube_root)

    def write(name: str) -> str:
        report = PUBLISHED[name]
        sources = [folder for table in report.tables or sorted(folders) for folder in folders.get(table, [])]
        made_from = hashlib.sha1("\n".join(sources).encode()).hexdigest()
        return store.write_version(report.rows(cube), f"{root}/{name}", version_id=made_from)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        paths = dict(zip(PUBLISHED, pool.map(write, PUBLISHED)))
    listed = spark.createDataFrame(list(paths.items()), "report string, path string")
    store.write_version(listed.coalesce(1), f"{root}/publications")
    return paths


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each report in the latest complete publication; empty before the first."""
    latest = store.latest_version_path(spark, f"{root}/publications")
    return {r.report: r.path for r in spark.read.parquet(latest).collect()} if latest else {}


def _differ(a: str, b: str) -> F.Column:
    return F.coalesce(F.abs(F.col(a) - F.col(b)) > SAME, F.col(a).isNull() != F.col(b).isNull())


def changed_figures(spark: SparkSession, before: dict[str, str], after: dict[str, str]) -> DataFrame:
    """Every figure that differs between two publications, or that only the later one has.

    Only reports that were written anew are read.
    """
    sides = [
        figures(name, spark.read.parquet(path)).withColumn("new", F.lit(new))
        for name in after if before.get(name) != after[name]
        for path, new in ((before.get(name), False), (after[name], True)) if path
    ]
    if not sides:
        kinds = "report string, geo string, geo_object_label string, time_period int, category string, detail string"
        sides = [spark.createDataFrame([], f"{kinds}, value double, part double, new boolean")]
    held = lambda column, new: F.max(F.when(F.col("new") == new, F.col(column)))
    pairs = reduce(DataFrame.unionByName, sides).groupBy(*FIGURE_KEY).agg(
        F.bool_and("new").alias("is_new"), F.bool_or("new").alias("stays"),
        held("value", False).alias("old_value"), held("part", False).alias("old_part"),
        held("value", True).alias("new_value"), held("part", True).alias("new_part"),
    )
    changed = F.col("is_new") | _differ("old_value", "new_value") | _differ("old_part", "new_part")
    return pairs.where(F.col("stays") & changed).drop("stays")
