"""Current-cell rule on hand-made rows, and its laws on the dirty sample."""

import datetime as dt

from pyspark.sql import functions as F

from terrastat.operators.cells import CELL_KEY, current_cells
from terrastat.plans.ingest import rejected_rows
from terrastat.sources.tables import OBSERVATIONS, read_observations

T1 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def rows(*specs):
    out = []
    for geo, label, year, value, ts in specs:
        out.append((geo, "Nom", "Commune", "FAM_T3", "FAM", label, year, value, ts))
    return out


def test_latest_release_then_largest_value(spark):
    df = spark.createDataFrame(
        rows(
            ("01001", "A", 2022, "10", T1),
            ("01001", "A", 2022, "12,5", T2),  # later release wins
            ("01001", "B", 2022, "3", T2),
            ("01001", "B", 2022, "7", T2),  # same release: larger value wins
            ("01001", "B", 2022, "nd", T2),
            ("01001", "C", 2022, "5", T1),
            ("01001", "C", 2022, "5", T1),  # exact repeat counts once
            ("2A004", "A", 2022, "nd", T2),
            ("2A004", "A", 2022, "4", T1),  # a secret later release still wins
        ),
        OBSERVATIONS,
    )
    got = {
        (r.geo, r.tab_measure_label): (r.obs_raw, r.obs_value)
        for r in current_cells(df).collect()
    }
    assert got == {
        ("01001", "A"): ("12,5", 12.5),
        ("01001", "B"): ("7", 7.0),
        ("01001", "C"): ("5", 5.0),
        ("2A004", "A"): ("nd", None),
    }


def test_null_keys_are_rejected(spark):
    df = spark.createDataFrame(
        rows(("01001", "A", 2022, "1", T1), (None, "A", 2022, "1", T1), ("01001", None, 2022, "1", T1),
             ("01001", "A", None, "1", T1), ("01001", "A", 2022, "1", None)),
        OBSERVATIONS,
    )
    assert current_cells(df).count() == 1
    assert rejected_rows(df).count() == 4


def test_laws_on_dirty_sample(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    cube = current_cells(raw)
    n = cube.count()
    assert cube.select(*CELL_KEY).distinct().count() == n
    # Re-running on its own output (values re-read from obs_raw) gives the same rows.
    again = current_cells(cube.withColumn("obs_value", F.col("obs_raw")).drop("obs_raw"))
    assert again.exceptAll(cube).count() == 0 and cube.exceptAll(again).count() == 0
    # Codes keep their text form.
    codes = {r.geo for r in cube.select("geo").distinct().collect()}
    assert any(c.startswith("2A") for c in codes) and any(c.startswith("97") for c in codes)
