"""Structured Streaming jobs over indicator files arriving in a folder.

* :func:`start_cube_ingest` reads new files with the declared schema and
  adds the current rows of each micro-batch to the stored cube (latest release
  per cell wins, so a late row never replaces a newer version). A batch is named
  by its stream, which the checkpoint folder identifies, and its epoch. That makes
  a replayed epoch after a restart a no-op, and several streams can feed one cube:
  progress lives in the checkpoint, results in committed cube batches.
* :func:`start_quality_counts` keeps running counts of delivered, secret,
  missing and unparsable values per table and release day in the state
  store (no watermark: late rows still count; the state is one row per
  table and day). Each epoch writes the full current counts as a committed
  version, again named by stream and epoch.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrastat.functions.values import utc_day, value_problem
from terrastat.plans.ingest import append_release
from terrastat.sources import store
from terrastat.sources.tables import OBSERVATIONS


def observation_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Indicator files of a folder as a stream, with the declared schema.

    What matches ``file_glob`` may be a file or a folder of part files. At most one of
    the limits of a micro-batch can be given.
    """
    reader = spark.readStream.schema(OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(os.path.join(folder, file_glob))


def _epoch_name(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    stream = hashlib.sha1(store.full_path(spark, checkpoint).encode()).hexdigest()[:12]
    return f"{stream}-epoch-{epoch_id:012d}"


def start_cube_ingest(stream: DataFrame, cube_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Add every micro-batch to the cube under ``cube_root``."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        append_release(cube_root, batch, _epoch_name(batch.sparkSession, checkpoint, epoch_id))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def quality_counts(stream: DataFrame) -> DataFrame:
    """Per table and UTC release day: rows, secret, missing and unparsable values."""
    problem = value_problem("obs_value")
    return stream.groupBy("id_tab", utc_day("release_ts").alias("release_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(problem == "secret", F.lit(1))).alias("n_secret"),
        F.count(F.when(problem.isin("null", "empty", "nan"), F.lit(1))).alias("n_missing"),
        F.count(F.when(problem == "text", F.lit(1))).alias("n_unparsable"),
    )


def start_quality_counts(stream: DataFrame, out_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain :func:`quality_counts` and publish them after every epoch."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store.write_version(batch, out_root, version_id=_epoch_name(batch.sparkSession, checkpoint, epoch_id))

    writer = (
        quality_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
