"""Sums by category and shares of a territory-year total.

Two plans give the same rows:

* known categories (fixed by the rules): one ``groupBy`` on the territory-year
  with one conditional sum and count per category. Partial aggregation runs
  map-side, there is a single shuffle, and the total is computed in the same
  row; categories are then unfolded with ``inline``.
* categories taken from the data (e.g. a stripped label prefix): ``groupBy``
  on territory-year-category, then the total as a window sum per
  territory-year.

Sums follow the reports' rules: ``total_groupe`` is the sum of the non-null
values of a category (0 when none), ``part_groupe`` is 100 x share, and 0 when
the territory-year total is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["geo", "geo_object_label", "time_period"]


def guarded_share(part: Column, total: Column, scale: float = 100.0) -> Column:
    """scale * part / total, and 0 when total is 0."""
    return F.when(total != 0, F.lit(scale) * part / total).otherwise(F.lit(0.0))


def shares_known(
    classified: DataFrame,
    categories: list[str],
    group: list[str] = GROUP,
    value: str = "obs_value",
    category: str = "category",
) -> DataFrame:
    """Category sums and shares for a fixed category list (single shuffle).

    Returns ``group + [category, ord, total_groupe, total, part_groupe]`` with
    one row per group and category present (at least one classified cell).
    """
    cat = F.col(category)
    aggs = []
    for i, c in enumerate(categories):
        aggs.append(F.sum(F.when(cat == c, F.col(value))).alias(f"_s{i}"))
        aggs.append(F.count(F.when(cat == c, F.lit(1))).alias(f"_n{i}"))
    wide = classified.groupBy(*group).agg(*aggs)
    sums = [F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) for i in range(len(categories))]
    total = sums[0]
    for s in sums[1:]:
        total = total + s
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias(category),
                F.lit(i + 1).alias("ord"),
                sums[i].alias("total_groupe"),
                F.col(f"_n{i}").alias("_n"),
            )
            for i, c in enumerate(categories)
        ]
    )
    return (
        wide.select(*group, total.alias("total"), F.inline(entries))
        .where(F.col("_n") > 0)
        .select(
            *group,
            category,
            F.col("ord").cast("int").alias("ord"),
            "total_groupe",
            "total",
            guarded_share(F.col("total_groupe"), F.col("total")).alias("part_groupe"),
        )
    )


def shares_open(
    classified: DataFrame,
    group: list[str] = GROUP,
    value: str = "obs_value",
    category: str = "category",
) -> DataFrame:
    """Category sums and shares when the categories come from the data."""
    sums = classified.groupBy(*group, category).agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total_groupe")
    )
    total = F.sum("total_groupe").over(Window.partitionBy(*group))
    return sums.select(
        *group,
        category,
        F.lit(None).cast("int").alias("ord"),
        "total_groupe",
        total.alias("total"),
    ).withColumn("part_groupe", guarded_share(F.col("total_groupe"), F.col("total")))
