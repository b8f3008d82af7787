"""Helpers that the corpus operators share: shared-folder checkpoints, checked broadcasts, sorted groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.session import checkpoint_dir

#: Rows up to which a slim table (a few numbers a row) is sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Bytes, written as text, up to which a table with texts or arrays is sent to every executor.
BROADCAST_BYTES = 100_000_000


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    The rows survive the loss of any executor, and later readers do not repeat
    the work that made them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows, else unmarked.

    Call it with kept or cheap tables, since it counts them.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def bounded_side(df: DataFrame, size: int = BROADCAST_BYTES) -> DataFrame:
    """As :func:`small_side`, for rows of any length: all texts and arrays together may have ``size`` bytes."""
    rows = df.limit(BROADCAST_ROWS + 1).select(F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    count, total = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    return F.broadcast(df) if count <= BROADCAST_ROWS and (total or 0) <= size else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def runs_of(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of rows with equal ``keys``, over rows sorted by them.

    Holds one batch and one run at a time.
    """
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        if frame.empty:
            continue
        key = frame[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist()]
        columns = {c: frame[c].to_numpy() for c in frame}
        for start, end in zip(cuts, cuts[1:]):
            yield {c: v[start:end] for c, v in columns.items()}
        rest = frame.iloc[cuts[-1]:]
    if rest is not None and len(rest):
        yield {c: rest[c].to_numpy() for c in rest}
