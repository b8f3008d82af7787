"""Clean cube: ingest, quarantine, merge of new releases, time travel, quality.

The clean cube is stored partitioned by ``id_tab``. Each write is a committed
batch folder (see :mod:`terrastat.sources.store`). A full ingest writes one
batch with every table. Merging a release writes a batch with only the tables
the release touches, which replaces them; appending one writes only its own
rows, and readers choose the current row of each cell. Readers never see half a
write, and re-running a release with the same id is a no-op. Appending suits
many small deliveries; ``write_cube_batch(read_cube(spark, root), root)`` folds
them into one batch.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastat.functions.values import departement_of, parse_value, utc_instant, value_problem
from terrastat.operators.cells import (
    CELL_KEY,
    CUBE_COLUMNS,
    STORED_ORDER,
    has_full_key,
    latest_per_cell,
    parse_observations,
    task_count,
)
from terrastat.sources import store
from terrastat.sources.tables import OBSERVATIONS

# ------------------------------------------------------------------ ingest


def ingest_observations(raw: DataFrame) -> DataFrame:
    """Current row of every cell with ``obs_raw`` and parsed ``obs_value``."""
    return latest_per_cell(delivered_cells(raw))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Delivered rows that cannot enter the cube: a key column or the release
    time is missing."""
    return raw.where(~has_full_key(raw))


def delivered_cells(raw: DataFrame) -> DataFrame:
    """Delivered rows that can enter the cube, in its columns; a cell may still have several."""
    return parse_observations(raw).where(has_full_key(raw))


def cube_layout(cells: DataFrame) -> DataFrame:
    """The current row of every cell, arranged for writing partitioned by table.

    Range partitioning on (id_tab, geo) gives each task a contiguous slice,
    so a task writes one or two table folders (few files), and a large table
    is split over many tasks by territory code. A slice holds whole cells, so
    their current rows are chosen in it and the rows are shuffled only once;
    values are read from their text after that. Rows are sorted inside each
    file so Parquet min/max statistics skip row groups on zone type, code and
    year.
    """
    delivered = cells.drop("obs_value").withColumnRenamed("obs_raw", "obs_value")
    slices = delivered.repartitionByRange(task_count(cells), "id_tab", "geo")
    return latest_per_cell(parse_observations(slices)).sortWithinPartitions(*STORED_ORDER)


#: Starts the version id of batches that hold only the tables of a release.
MERGED = "merge-"
#: Starts the version id of batches that add rows to the tables before them.
APPENDED = "append-"


def write_cube_batch(cube: DataFrame, root: str, batch_id: str | None = None) -> str:
    """Commit the current row of every cell as one batch folder partitioned by ``id_tab``.

    Without an id starting with ``MERGED`` or ``APPENDED`` the batch is the whole
    cube: tables that it lacks are no longer part of it. An id with such a start is
    known only until the next whole cube, which need not hold what it brought.
    """
    if batch_id is not None and batch_id.startswith((MERGED, APPENDED)):
        batch_id = f"{batch_id}~{_latest_whole(cube.sparkSession, root)}"
    return store.write_version(
        cube_layout(cube.select(*CUBE_COLUMNS)), root, ["id_tab"], version_id=batch_id
    )


def _latest_whole(spark: SparkSession, root: str) -> str:
    """Version id of the latest batch that was a whole cube; empty before the first."""
    for version in reversed(store.committed_versions(spark, root)):
        name, _, batch = version.partition("~")
        if not batch.startswith((MERGED, APPENDED)):
            return name.removeprefix(store.VERSION_PREFIX)
    return ""


def table_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """id_tab -> its folders: the latest batch that replaced it, and those appended since."""
    latest: dict[str, list[str]] = {}
    for version in store.committed_versions(spark, root):
        batch = version.partition("~")[2]
        if not batch.startswith((MERGED, APPENDED)):
            latest.clear()
        fs, p = store._fs(spark, os.path.join(root, version))
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("id_tab="):
                before = latest.get(table := unquote(name[len("id_tab="):]), [])
                latest[table] = [*(before if batch.startswith(APPENDED) else []), os.path.join(root, version, name)]
    return latest


def read_cube(spark: SparkSession, root: str, id_tabs: list[str] | None = None) -> DataFrame:
    """The stored clean cube (optionally only some tables).

    All folders are read in one scan. Only tables with appended batches need their
    current rows chosen.
    """
    folders = table_folders(spark, root)
    wanted = [folders[t] for t in (sorted(folders) if id_tabs is None else id_tabs) if t in folders]
    schema = T.StructType(
        [f for f in OBSERVATIONS.fields if f.name not in ("id_tab", "obs_value")]
        + [T.StructField("obs_raw", T.StringType()), T.StructField("obs_value", T.DoubleType())]
        + [T.StructField("id_tab", T.StringType())]
    )

    def scan(chosen: list[list[str]]) -> DataFrame:
        if not chosen:
            return spark.createDataFrame([], schema).select(*CUBE_COLUMNS)
        reader = spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(path for paths in chosen for path in paths)).select(*CUBE_COLUMNS)

    whole, layered = [f for f in wanted if len(f) == 1], [f for f in wanted if len(f) > 1]
    if not layered:
        return scan(whole)
    current = latest_per_cell(scan(layered))
    return scan(whole).unionByName(current) if whole else current


def merge_release(spark: SparkSession, root: str, release_raw: DataFrame,
                  release_id: str | None = None) -> str:
    """Upsert a delivered release into the stored cube.

    Per cell the row with the latest release (then the largest value) wins
    over both the stored row and the new rows; cells absent from the release
    keep their row; nothing is deleted. Only tables present in the release are
    rewritten, as a new committed batch. With a ``release_id`` a second run of
    the same release finds its committed batch and does nothing; a run that
    stopped before committing leaves no visible trace and is simply redone.
    """
    batch = f"{MERGED}{release_id or store.new_version_id()}"
    touched = [r[0] for r in release_raw.select("id_tab").distinct().collect()]
    if not touched:
        return root
    old = read_cube(spark, root, touched)
    return write_cube_batch(old.unionByName(delivered_cells(release_raw)), root, batch)


def append_release(root: str, release_raw: DataFrame, release_id: str) -> str:
    """Add a delivered release to the stored cube without reading or rewriting it.

    The result is that of :func:`merge_release`; the current rows are chosen when the
    cube is read. A second run of the same release does nothing.
    """
    return write_cube_batch(delivered_cells(release_raw), root, f"{APPENDED}{release_id}")


def cube_as_of(raw: DataFrame, instant: str = "2023-01-01 00:00:00") -> DataFrame:
    """The clean cube as it stood at ``instant`` (UTC): rows released up to then."""
    return ingest_observations(raw.where(F.col("release_ts") <= utc_instant(instant)))


# -------------------------------------------------------------- quarantine


def quarantine_bad_values(raw: DataFrame) -> DataFrame:
    """Every delivered row whose value is not a plain number, with the reason."""
    reason = value_problem("obs_value")
    return raw.select(
        "geo",
        "geo_object_label",
        "id_tab",
        "tab_measure_label",
        "time_period",
        "obs_value",
        "release_ts",
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


# ----------------------------------------------------------------- quality


def data_quality_summary(raw: DataFrame) -> DataFrame:
    """Dirt per table and year: missing, secret and unparsable values, exact
    repeats and revised cells.

    Exact repeats collapse first (an aggregation over all columns, combined
    map-side, so a row copied millions of times costs little); per-cell counts
    follow, then the per table-year summary.
    """
    all_cols = raw.columns
    problem = value_problem("obs_value")
    distinct_rows = raw.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_m"))
    m = F.col("_m")
    per_cell = distinct_rows.groupBy(*CELL_KEY).agg(
        F.sum(m).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(problem.isin("null", "empty"), m).otherwise(0)).alias("_null"),
        F.sum(F.when(problem == "secret", m).otherwise(0)).alias("_secret"),
        F.sum(F.when(problem.isin("nan", "text"), m).otherwise(0)).alias("_bad"),
        (F.min("release_ts") < F.max("release_ts")).alias("_revised"),
    )
    return per_cell.groupBy("id_tab", "time_period").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("_null").alias("n_null"),
        F.sum("_secret").alias("n_secret"),
        F.sum("_bad").alias("n_unparsable"),
        (F.sum("_rows") - F.sum("_distinct")).alias("n_exact_repeats"),
        F.count(F.when(F.col("_revised"), F.lit(1))).alias("n_revised_cells"),
    )


def release_diff(raw: DataFrame) -> DataFrame:
    """Cells revised by a later release: first and latest value, and the change."""
    per_release = raw.where(has_full_key(raw)).groupBy(*CELL_KEY, "release_ts").agg(
        F.max("obs_value").alias("raw")
    )
    s = F.struct("release_ts", "raw")
    per_cell = per_release.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_releases"),
        F.min(s).alias("f"),
        F.max(s).alias("l"),
    ).where(F.col("n_releases") > 1)
    first_value = parse_value(F.col("f.raw"))
    latest_value = parse_value(F.col("l.raw"))
    return per_cell.select(
        *CELL_KEY,
        F.col("f.release_ts").alias("first_release"),
        F.col("l.release_ts").alias("latest_release"),
        F.col("f.raw").alias("first_raw"),
        F.col("l.raw").alias("latest_raw"),
        first_value.alias("first_value"),
        latest_value.alias("latest_value"),
        (latest_value - first_value).alias("change"),
        "n_releases",
    )


# Measure codes that are rates, amounts or areas rather than counts.
NON_COUNT_MEASURES = ["TX", "REV", "SAL", "SUP"]


def departement_consistency(raw: DataFrame) -> DataFrame:
    """Published département values against the sum of their communes.

    One per-cell choice over communes and départements together, then one
    aggregation keyed by (département, table, label, year): a commune cell
    counts towards its département's sum, a département cell gives the
    published value. No join, and the rows are shuffled once: dealt by the
    second key, they lie together for both steps.
    """
    key = ["id_tab", "tab_measure_label", "time_period"]
    is_dep = F.col("geo_object_label") == "Département"
    is_commune = F.col("geo_object_label") == "Commune"
    src = raw.where(is_commune | is_dep).withColumn("dep", F.when(is_dep, F.col("geo")).otherwise(departement_of("geo")))
    src = src.where(has_full_key(src)).repartition(task_count(raw), "dep", *key)
    cells = latest_per_cell(parse_observations(src, "dep"), "dep").where(~F.col("tab_measure").isin(NON_COUNT_MEASURES))
    g = cells.groupBy(F.col("dep").alias("geo"), *key).agg(
        F.count(F.when(is_dep, F.lit(1))).alias("n_dep"),
        F.max(F.when(is_dep, F.col("obs_value"))).alias("dep_value"),
        F.sum(F.when(is_commune, F.col("obs_value"))).alias("communes_sum"),
        F.count(F.when(is_commune, F.lit(1))).alias("n_communes"),
        F.count(F.when(is_commune & F.col("obs_value").isNull(), F.lit(1))).alias("n_null"),
    ).where(F.col("n_dep") > 0)
    rel = F.when(
        F.col("dep_value").isNotNull() & F.col("communes_sum").isNotNull() & (F.col("dep_value") != 0),
        F.abs(F.col("dep_value") - F.col("communes_sum")) / F.abs(F.col("dep_value")),
    )
    return g.select(
        "geo",
        *key,
        "dep_value",
        F.when(F.col("n_communes") > 0, F.col("communes_sum")).alias("communes_sum"),
        "n_communes",
        "n_null",
        rel.alias("rel_diff"),
    )
