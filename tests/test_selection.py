"""Selections: parameterised SQL slice, territory filter, empty selection."""

from pyspark.sql import functions as F

from support import same_rows
from terrastat.operators.cells import cells_of
from terrastat.plans import selection
from terrastat.sources.tables import read_observations


def test_param_slice_equals_dataframe_filter(spark, odd_dir):
    selection.register_views(spark, odd_dir)
    got = selection.param_slice(spark, 2023, "Commune", "29002", "POP_T2")
    raw = read_observations(spark, odd_dir)
    want = cells_of(
        raw.where(
            (F.col("time_period") == 2023)
            & (F.col("geo_object_label") == "Commune")
            & (F.col("geo") == "29002")
        ),
        "POP_T2",
    )
    rows = [tuple(r) for r in got.collect()]
    ok, msg = same_rows(rows, [tuple(r) for r in want.collect()])
    assert rows and ok, msg
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(geo,29002)" in plan


def test_empty_selection_and_quoted_values(spark, odd_dir):
    selection.register_views(spark, odd_dir)
    assert selection.param_slice(spark, 2023, "Commune", None, "POP_T2").count() == 0
    assert selection.param_slice(spark, 2023, "Commune", "29002' OR '1'='1", "POP_T2").count() == 0
    raw = read_observations(spark, odd_dir)
    assert selection.select_territory(raw, None).count() == 0
    one = selection.select_territory(raw, "29002", "Commune", 2023)
    assert one.count() > 0
    assert one.where((F.col("geo") != "29002") | (F.col("time_period") != 2023)).count() == 0
