"""What a stored cube returns after several writes, and wide tables of odd labels; all rows are made up."""

import datetime as dt
import os

from terrastat.plans import indicators, ingest, model
from terrastat.sources.tables import OBSERVATIONS


def delivered(spark, *rows):
    """Delivered rows of (table, label, value, release day)."""
    return spark.createDataFrame(
        [("01001", "A", "Commune", t, "POP", label, 2022, value, dt.datetime(2023, 1, day)) for t, label, value, day in rows], OBSERVATIONS
    )


def stored(spark, root):
    return {(r.id_tab, r.tab_measure_label): r.obs_value for r in ingest.read_cube(spark, root).collect()}


def test_newest_release_wins_whatever_its_name(spark, scratch_dir):
    root = os.path.join(scratch_dir, "cube")
    ingest.write_cube_batch(ingest.ingest_observations(delivered(spark, ("A:B", "x", "1", 1), ("T", "x", "5", 1))), root)
    ingest.merge_release(spark, root, delivered(spark, ("A:B", "x", "2", 2)), "release-2")
    ingest.merge_release(spark, root, delivered(spark, ("A:B", "x", "10", 10), ("A:B", "y", "7", 10)), "release-10")
    ingest.merge_release(spark, root, delivered(spark, ("A:B", "x", "99", 11)), "release-2")  # known already
    assert stored(spark, root) == {("A:B", "x"): 10.0, ("A:B", "y"): 7.0, ("T", "x"): 5.0}


def test_appended_releases_count_once_and_older_ones_lose(spark, scratch_dir):
    root = os.path.join(scratch_dir, "cube")
    ingest.append_release(root, delivered(spark, ("T", "x", "5", 5), ("U", "x", "1", 1)), "a")
    ingest.append_release(root, delivered(spark, ("T", "x", "3", 3), ("T", "y", "4", 3)), "b")
    ingest.append_release(root, delivered(spark, ("T", "x", "99", 9)), "a")  # known already
    assert stored(spark, root) == {("T", "x"): 5.0, ("T", "y"): 4.0, ("U", "x"): 1.0}
    ingest.merge_release(spark, root, delivered(spark, ("T", "x", "6", 6)), "c")
    assert stored(spark, root) == {("T", "x"): 6.0, ("T", "y"): 4.0, ("U", "x"): 1.0}


def test_full_ingest_replaces_merges_and_drops_absent_tables(spark, scratch_dir):
    root = os.path.join(scratch_dir, "cube")
    ingest.write_cube_batch(ingest.ingest_observations(delivered(spark, ("T", "x", "1", 1), ("GONE", "x", "1", 1))), root)
    ingest.merge_release(spark, root, delivered(spark, ("T", "x", "2", 2)), "r")
    ingest.write_cube_batch(ingest.ingest_observations(delivered(spark, ("T", "x", "3", 3))), root)
    assert stored(spark, root) == {("T", "x"): 3.0}


def test_a_release_can_come_again_after_a_full_ingest_without_it(spark, scratch_dir):
    root = os.path.join(scratch_dir, "cube")
    base = ingest.ingest_observations(delivered(spark, ("T", "x", "1", 1)))
    ingest.write_cube_batch(base, root)
    for _ in range(2):
        ingest.merge_release(spark, root, delivered(spark, ("T", "x", "2", 2)), "r")
        ingest.append_release(root, delivered(spark, ("T", "y", "3", 3)), "s")
        assert stored(spark, root) == {("T", "x"): 2.0, ("T", "y"): 3.0}
        ingest.write_cube_batch(base, root)
        assert stored(spark, root) == {("T", "x"): 1.0}


def test_wide_table_keeps_labels_that_differ_by_case(spark, scratch_dir):
    raw = delivered(spark, ("T", "Pop", "1", 1), ("T", "POP", "2", 1), ("T", "pop (2)", "3", 1), ("T", "Geo", "4", 1))
    wide = indicators.indicator_wide(raw, "T")
    path = os.path.join(scratch_dir, "wide")
    wide.write.parquet(path)
    row = spark.read.parquet(path).first().asDict()
    assert {k: v for k, v in row.items() if isinstance(v, float)} == {"POP": 2.0, "Pop (3)": 1.0, "pop (2)": 3.0, "Geo (2)": 4.0}


def test_r2_is_null_for_equal_gaps(spark):
    gaps = spark.range(5000).selectExpr("cast(id as string) geo", "2023 time_period", "12345.678D gap")
    scores = {"lasso": gaps.selectExpr("geo", "gap + 1 as predicted_gap")}
    assert model.evaluate(scores, gaps).first().r2 is None
