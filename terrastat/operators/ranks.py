"""Row numbers within groups of any size, and rounding that keeps a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.session import checkpoint_dir


def numbered(rows: DataFrame, group: str, order: list[Column], result: str = "rank") -> DataFrame:
    """Add the place of each row, from 1, in its group in the given order.

    The rows are dealt into ranges of group and order, numbered within each range, and
    moved on by the size of the ranges before it: no task sorts a whole group. The order
    must leave no ties. The ranges are kept in the checkpoint folder, so that a repeated
    task cannot number rows of other ranges.
    """
    checkpoint_dir(rows.sparkSession)
    ranges = rows.repartitionByRange(F.col(group).asc_nulls_first(), *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col(group).alias("_group"), F.col("_range").alias("_in"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    placed = ranges.withColumn("_inside", inside).join(sizes, (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
    return placed.select(*rows.columns, (F.col("_before") + F.col("_inside")).alias(result))


def whole_parts(rows: DataFrame, group: list[str], value: str, order: list[str], result: str) -> DataFrame:
    """Add ``value`` as a whole number, such that each group adds up to its rounded total.

    All values are rounded down; those with the largest remainders, ties in ``order``,
    then get one more until the total is reached. Null stays null. Values count to six
    decimals, so that errors of earlier sums do not matter.
    """
    exact = F.round(value, 6)
    remainder = F.round(exact - F.floor(exact), 6)
    parts = Window.partitionBy(*group)
    missing = F.floor(F.round(F.sum(exact).over(parts), 6) + 0.5) - F.sum(F.floor(exact)).over(parts)
    place = F.row_number().over(parts.orderBy(remainder.desc_nulls_last(), *order))
    return rows.withColumn(result, (F.floor(exact) + F.when(place <= missing, 1).otherwise(0)).cast("long"))
