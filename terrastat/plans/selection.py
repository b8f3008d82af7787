"""Dashboard selections: one territory, zone type, year and table.

Reports are computed for every territory at once; a dashboard page shows one
selection of them. The selection is a filter on the result, or, for ad-hoc
SQL, named parameter markers bound by ``spark.sql(..., args=...)`` — values
never go into the SQL text, so a territory name with a quote cannot change
the statement. No territory chosen gives an empty result, not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators.cells import cells_of
from terrastat.sources.tables import SCHEMAS, read_table

# Cells of one table for one territory, zone type and year.
SLICE_SQL = """
SELECT * FROM observations
WHERE time_period = :year
  AND geo_object_label = :zone
  AND geo = :geo
  AND id_tab = :id_tab
"""


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every delivered table as a temporary view under its name.

    Views are lazy handles on the Parquet files: nothing is read until a
    query runs, and filters of the query reach the scan.
    """
    for name in SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(SCHEMAS)


def select_territory(df: DataFrame, geo: str | None, zone: str | None = None,
                     year: int | None = None) -> DataFrame:
    """Rows of one territory (and optionally zone type and year); none when
    ``geo`` is None."""
    if geo is None:
        return df.where(F.lit(False))
    cond = F.col("geo") == geo
    if zone is not None:
        cond = cond & (F.col("geo_object_label") == zone)
    if year is not None:
        cond = cond & (F.col("time_period") == year)
    return df.where(cond)


def param_slice(spark: SparkSession, year: int, zone: str, geo: str | None, id_tab: str) -> DataFrame:
    """Current cells of one selection through parameterised SQL on the
    registered ``observations`` view (see :func:`register_views`)."""
    rows = spark.sql(
        SLICE_SQL, args={"year": year, "zone": zone, "geo": geo or "", "id_tab": id_tab}
    )
    if geo is None:
        rows = rows.where(F.lit(False))
    return cells_of(rows)
