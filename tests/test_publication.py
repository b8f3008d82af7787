"""Published reports after a release: only those on touched tables are written, and changes are listed."""

import pytest
from pyspark.sql import functions as F

from support import same_rows
from terrastat import jobs
from terrastat.functions.values import utc_instant
from terrastat.plans import ingest
from terrastat.plans.publication import FIGURE_KEY, PUBLISHED, changed_figures, figures, published, refresh
from terrastat.sources.tables import read_observations


def close(a, b):
    return a == b if a is None or b is None else abs(a - b) <= 1e-6


@pytest.mark.parametrize("cutoff", ["2024-01-01 00:00:00", "2100-01-01 00:00:00"])
def test_changes_are_those_between_two_full_publications(spark, odd_dir, cutoff):
    raw = read_observations(spark, odd_dir)
    sides = []
    for rows in (raw.where(F.col("release_ts") < utc_instant(cutoff)), raw):
        side = {}
        for name, report in PUBLISHED.items():
            for r in figures(name, report.rows(rows)).collect():
                assert r[:6] not in side
                side[r[:6]] = r[6:]
        sides.append(side)
    old, new = sides
    expected = {k: (k not in old, *old.get(k, (None, None)), *v) for k, v in new.items()
                if k not in old or not all(map(close, old[k], v))}
    found = jobs.refresh_reports(spark, odd_dir, cutoff).collect()
    assert {r[:6] for r in found} == set(expected) and len(found) == len(expected)
    assert all(r[6] == expected[r[:6]][0] and all(map(close, r[7:], expected[r[:6]][1:])) for r in found)
    assert bool(expected) == (cutoff < "2100")


def test_only_reports_on_touched_tables_are_written(spark, odd_dir, scratch_dir):
    raw = read_observations(spark, odd_dir)
    late = (F.col("id_tab") == "FAM_T3") & (F.abs(F.xxhash64("geo", "tab_measure_label")) % 3 == 0)
    cube, root = f"{scratch_dir}/cube", f"{scratch_dir}/reports"
    ingest.write_cube_batch(ingest.ingest_observations(raw.where(~late)), cube)
    before = refresh(spark, cube, root)
    assert published(spark, root) == before == refresh(spark, cube, root)
    assert changed_figures(spark, before, before).isEmpty()
    ingest.merge_release(spark, cube, raw.where(late), "late")
    after = refresh(spark, cube, root)
    assert published(spark, root) == after
    written = {name for name in after if after[name] != before[name]}
    assert written == {name for name, report in PUBLISHED.items() if not report.tables or "FAM_T3" in report.tables}
    for name in written:
        stored, full = spark.read.parquet(after[name]).collect(), PUBLISHED[name].rows(raw).collect()
        assert same_rows([tuple(r) for r in stored], [tuple(r) for r in full]) == (True, "")


def test_reports_read_no_other_tables_than_those_named(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    for name, report in PUBLISHED.items():
        if report.tables:
            assert report.rows(raw.where(~F.col("id_tab").isin(*report.tables))).isEmpty(), name
