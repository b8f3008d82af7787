"""Current version of every indicator cell.

A cell is one (territory, zone type, source table, label, year). The delivered
file may hold the same cell several times: exact repeats, and late corrections
with a later ``release_ts``. The current row of a cell is the one with the
latest release; among rows of the same release the largest parsed value wins,
and the remaining ties are broken on the raw text, the name and the measure
code so that re-runs give identical rows.

The choice is a ``max`` over a struct ordered by those fields. It is an
aggregate, so Spark combines rows map-side before the shuffle: a cell repeated
millions of times costs one row per input split, never one overloaded task.
Where the next step needs the rows together by other columns too, they are first
dealt by these (see :func:`task_count`), and the choice needs no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.functions.values import parse_value

CELL_KEY = ["geo", "geo_object_label", "id_tab", "tab_measure_label", "time_period"]
#: The same columns in the order in which a stored cube is sorted.
STORED_ORDER = ["id_tab", "geo_object_label", "geo", "time_period", "tab_measure_label"]
TERRITORY = ["geo", "geo_object_label"]

CUBE_COLUMNS = [
    "geo",
    "geo_label",
    "geo_object_label",
    "id_tab",
    "tab_measure",
    "tab_measure_label",
    "time_period",
    "obs_raw",
    "obs_value",
    "release_ts",
]

#: Rows that one task sorts, about; with all columns they take some 250 MB.
ROWS_IN_TASK = 1_000_000


def task_count(rows: DataFrame) -> int:
    """In how many parts to deal ``rows`` for sorting: as the session says, or more if there are many.

    So the memory of a task doesn't grow with the table. Rows of a stored table are
    counted without reading its columns.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // ROWS_IN_TASK))


def parse_observations(raw: DataFrame, *further: str) -> DataFrame:
    """Delivered rows with ``obs_raw`` (text as delivered) and parsed ``obs_value``, then ``further`` columns."""
    return raw.select(
        "geo",
        "geo_label",
        "geo_object_label",
        "id_tab",
        "tab_measure",
        "tab_measure_label",
        "time_period",
        F.col("obs_value").alias("obs_raw"),
        parse_value("obs_value").alias("obs_value"),
        "release_ts",
        *further,
    )


def has_full_key(df: DataFrame) -> F.Column:
    """True when every cell-key column and the release time are filled."""
    cond = F.col("release_ts").isNotNull()
    for c in CELL_KEY:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest_per_cell(parsed: DataFrame, *further: str) -> DataFrame:
    """One row per cell: latest release, then largest value (see module doc).

    ``further`` columns, which must follow from the key, are kept after the others.
    """
    winner = F.max(
        F.struct(
            F.col("release_ts"),
            F.col("obs_value"),
            F.col("obs_raw"),
            F.col("geo_label"),
            F.col("tab_measure"),
        )
    ).alias("w")
    # Grouped in the order in which the cube is stored, so that writing it sorts no second time.
    return parsed.groupBy(*STORED_ORDER, *further).agg(winner).select(
        "geo",
        F.col("w.geo_label").alias("geo_label"),
        "geo_object_label",
        "id_tab",
        F.col("w.tab_measure").alias("tab_measure"),
        "tab_measure_label",
        "time_period",
        F.col("w.obs_raw").alias("obs_raw"),
        F.col("w.obs_value").alias("obs_value"),
        F.col("w.release_ts").alias("release_ts"),
        *further,
    )


def current_cells(raw: DataFrame) -> DataFrame:
    """Clean cube from delivered rows: parse values, keep rows with a full key,
    keep the current row of every cell."""
    return latest_per_cell(parse_observations(raw).where(has_full_key(raw)))


def _of_tables(raw: DataFrame, id_tabs: tuple[str, ...]) -> DataFrame:
    """Rows of some source tables, or all. Applied before the per-cell choice, the filter
    reaches the Parquet scan (and partition pruning when the cube is partitioned by table)."""
    return raw.where(F.col("id_tab").isin(list(id_tabs))) if id_tabs else raw


def cells_of(raw: DataFrame, *id_tabs: str) -> DataFrame:
    """Current cells of some source tables, with all columns."""
    return current_cells(_of_tables(raw, id_tabs))


def values_of(raw: DataFrame, *id_tabs: str) -> DataFrame:
    """Key and current ``obs_value`` of the cells of some source tables.

    The values are those of :func:`cells_of`; names, measure codes and delivered
    texts are neither read nor shuffled. A stored cube, known by its ``obs_raw``, has one
    row per cell already and is read as it is.
    """
    rows = _of_tables(raw, id_tabs)
    if "obs_raw" in rows.columns:
        return rows.select(*CELL_KEY, "obs_value")
    latest = F.max(F.struct("release_ts", parse_value("obs_value").alias("obs_value"))).alias("latest")
    return rows.where(has_full_key(rows)).groupBy(*CELL_KEY).agg(latest).select(*CELL_KEY, "latest.obs_value")
