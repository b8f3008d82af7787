"""Reproducible shuffle into shards by a permutation of row numbers.

Rows get gapless numbers in a fixed order. A Feistel network permutes the
numbers; numbers that leave the table's range walk on through the network until
they return. Shard and slot of any row number can be worked out without the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: Most buckets of rows that are numbered by themselves; their counts go to the driver.
BUCKETS = 65_536
#: Rows of a bucket, about, while there are fewer buckets.
BUCKET_ROWS = 100


def permuted(numbers: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """Where a seeded permutation of 0..rows-1 puts each number."""
    half = np.uint64(max(1, (max(rows - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(ROUNDS):
            key = np.uint64((seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15 % 2**64)
            mixed = (right ^ key) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << half) | right
        walking = out >= rows
    return out.astype(np.int64)


def numbered(rows: DataFrame, order: list[str], number: str) -> DataFrame:
    """Add gapless row numbers from 0 in an order that only the rows decide.

    Rows are dealt into hash buckets by the ``order`` columns; bucket sizes, summed,
    give each bucket its first number. Rows equal in all of these columns are
    interchangeable.
    """
    total = rows.count()
    buckets = min(total // BUCKET_ROWS + 1, BUCKETS)
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets))
    sizes = dict(rows.groupBy(bucket.alias("bucket")).count().collect())
    first = np.cumsum([0, *(sizes.get(b, 0) for b in range(buckets))])
    held = rows.sparkSession.sparkContext.broadcast(first)

    @F.pandas_udf("long")
    def start(buckets: pd.Series) -> pd.Series:
        return pd.Series(held.value[buckets.to_numpy()])

    place = F.row_number().over(Window.partitionBy(bucket).orderBy(*order))
    return rows.withColumn(number, place - 1).withColumn(number, F.col(number) + start(bucket))


def sharded(rows: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: a seeded shuffle into shards whose sizes differ by one row at most.

    ``order`` names the columns that tell rows apart, nulls included. Columns
    named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    total = rows.count()

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, seed))

    out = numbered(rows, order, "slot").withColumn("slot", shuffled("slot"))
    return out.withColumn("shard", (F.col("slot") % shards).cast("int")).withColumn(
        "slot", F.floor(F.col("slot") / shards).cast("long")
    )
