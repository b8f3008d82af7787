"""Values that jump from their previous year quite unlike the same indicator elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastat.operators.cells import task_count, values_of
from terrastat.operators.quantiles import group_quantile, with_groups
from terrastat.session import checkpoint_dir

SERIES = ["geo", "geo_object_label", "id_tab", "tab_measure_label"]
#: Territories of one zone type whose value of a label changed between the same two years.
PEERS = ["geo_object_label", "id_tab", "tab_measure_label", "time_period", "previous_year"]
#: Median deviation of the peers below which all changed alike and none stands out.
LEAST_SPREAD = 1e-9


def yearly_changes(raw: DataFrame) -> DataFrame:
    """The logarithm of each positive value over the latest earlier one of its series, if that is positive.

    The rows are dealt by series once, for the choice of current values and for their order.
    """
    series = Window.partitionBy(*SERIES).orderBy("time_period")
    values = values_of(raw.repartition(task_count(raw), *SERIES)).where("obs_value is not null").select(
        *SERIES, "time_period", F.col("obs_value").alias("value"),
        F.lag("time_period").over(series).alias("previous_year"), F.lag("obs_value").over(series).alias("previous_value"),
    )
    return values.where("value > 0 and previous_value > 0").withColumn("change", F.log(F.col("value") / F.col("previous_value")))


def series_breaks(raw: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Changes further from the median of their peers than ``threshold`` times the median distance.

    Both medians are exact and work for any number of peers. The changes and the medians
    are written to the checkpoint folder, since the next steps read them several times.
    """
    checkpoint_dir(raw.sparkSession)
    changes = yearly_changes(raw).checkpoint()
    medians = group_quantile(changes, PEERS, "change", result="median_change").checkpoint()
    centred = with_groups(changes, medians, PEERS)
    distance = F.abs(F.col("change") - F.col("median_change")).alias("distance")
    spread = group_quantile(centred.select(*PEERS, distance), PEERS, "distance", result="spread")
    scored = with_groups(centred, spread.where(F.col("spread") >= LEAST_SPREAD).checkpoint(), PEERS)
    scored = scored.withColumn("score", (F.col("change") - F.col("median_change")) / F.col("spread"))
    return scored.where(F.abs("score") > threshold).select(
        *SERIES, "time_period", "value", "previous_year", "previous_value", "change", "median_change", "score"
    )
