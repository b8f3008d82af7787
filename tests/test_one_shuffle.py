"""Jobs over all cells shuffle them once, in parts whose number grows with the rows."""

import pytest
from pyspark.sql import functions as F

from terrastat.operators import cells
from terrastat.plans import breaks, ingest, model, publication
from terrastat.sources.tables import read_observations


def shuffles(df, capsys) -> int:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange ")


def test_cube_is_written_with_one_shuffle(spark, odd_dir, capsys, monkeypatch):
    delivered = ingest.delivered_cells(read_observations(spark, odd_dir))
    assert shuffles(ingest.cube_layout(delivered), capsys) == 1
    monkeypatch.setattr(cells, "ROWS_IN_TASK", delivered.count() // 20)
    assert ingest.cube_layout(delivered).select(F.spark_partition_id()).distinct().count() > 15


def test_merge_shuffles_stored_and_new_rows_once(spark, odd_dir, scratch_dir, monkeypatch):
    """The rows given to the writer are not grouped before: a release may hold a cell twice."""
    given, write = [], ingest.write_cube_batch
    monkeypatch.setattr(ingest, "write_cube_batch", lambda rows, *more: (given.append(rows.count()), write(rows, *more))[1])
    raw = read_observations(spark, odd_dir)
    ingest.write_cube_batch(ingest.delivered_cells(raw), scratch_dir)
    stored = ingest.read_cube(spark, scratch_dir).count()
    ingest.merge_release(spark, scratch_dir, raw, "again")
    assert given[1] == stored + ingest.delivered_cells(raw).count()
    assert ingest.read_cube(spark, scratch_dir).count() == stored


@pytest.mark.parametrize("job", [ingest.departement_consistency, breaks.yearly_changes])
def test_rows_are_dealt_once_for_all_steps(spark, odd_dir, capsys, monkeypatch, job):
    raw = read_observations(spark, odd_dir)
    expected = job(raw)
    assert shuffles(expected, capsys) == 1
    monkeypatch.setattr(cells, "ROWS_IN_TASK", raw.count() // 20)
    parts = job(raw)
    assert parts.select(F.spark_partition_id()).distinct().count() > 15
    assert parts.count() == expected.count()


def test_reports_take_the_rows_of_a_stored_cube_as_they_are(spark, odd_dir, scratch_dir, capsys):
    ingest.write_cube_batch(ingest.delivered_cells(read_observations(spark, odd_dir)), scratch_dir)
    cube = ingest.read_cube(spark, scratch_dir)
    assert shuffles(publication.PUBLISHED["voters_series"].rows(cube), capsys) == 0


def test_folds_are_dealt_once(spark, capsys):
    """Cross-validation reads the folds many times; no reading shuffles the rows again."""
    train = spark.range(100).select(F.format_string("%05d", "id").alias("geo"), F.rand(1).alias("gap"))
    folds = model.balanced_folds(train, 3)
    assert sorted(r["count"] for r in folds.groupBy("fold").count().collect()) == [33, 33, 34]
    assert folds.select("geo").distinct().count() == 100
    assert shuffles(folds, capsys) == 0
