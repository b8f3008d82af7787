"""Versioned cube store, merge of releases, time travel and streaming ingest."""

import os

from pyspark.sql import functions as F

from terrastat import jobs
from terrastat.functions.values import utc_instant
from terrastat.plans import ingest
from terrastat.sources import store
from terrastat.sources.tables import read_observations
from terrastat.streaming import observations as streams


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_versions_replace_without_deleting(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    store.write_version(spark.range(3), root)
    store.write_version(spark.range(5), root)
    assert store.read_latest(spark, root).count() == 5
    assert len(store.committed_versions(spark, root)) == 2
    # A second write with a committed id is a no-op.
    p1 = store.write_version(spark.range(7), root, version_id="r1")
    p2 = store.write_version(spark.range(9), root, version_id="r1")
    assert p1 == p2 and spark.read.parquet(p1).count() == 7


def test_fingerprint_follows_file_changes(spark, scratch_dir):
    table = os.path.join(scratch_dir, "observations.parquet")
    spark.range(5).write.parquet(table)
    first = store.fingerprint(spark, [table])
    assert store.fingerprint(spark, [table]) == first
    spark.range(3).write.mode("append").parquet(table)
    assert store.fingerprint(spark, [table]) != first
    missing = os.path.join(scratch_dir, "absent.parquet")
    assert store.fingerprint(spark, [missing]) != store.fingerprint(spark, [table])


def test_merge_equals_full_ingest_for_any_cutoff(spark, odd_dir, scratch_dir):
    raw = read_observations(spark, odd_dir).cache()
    full = ingest.ingest_observations(raw)
    for i, cutoff in enumerate(["2015-01-01 00:00:00", "2023-01-01 00:00:00"]):
        c = utc_instant(cutoff)
        root = os.path.join(scratch_dir, f"cube{i}")
        ingest.write_cube_batch(ingest.ingest_observations(raw.where(F.col("release_ts") < c)), root)
        later = raw.where(F.col("release_ts") >= c)
        ingest.merge_release(spark, root, later, release_id="rel")
        merged = ingest.read_cube(spark, root)
        assert same(merged, full)
        # merging the same release again changes nothing
        ingest.merge_release(spark, root, later, release_id="rel-again")
        assert same(ingest.read_cube(spark, root), full)


def test_cube_as_of_laws(spark, odd_dir):
    raw = read_observations(spark, odd_dir)
    full = ingest.ingest_observations(raw)
    assert same(ingest.cube_as_of(raw, "2100-01-01 00:00:00"), full)
    past = ingest.cube_as_of(raw, "2020-01-01 00:00:00")
    assert past.where(F.col("release_ts") > utc_instant("2020-01-01 00:00:00")).count() == 0


def _split_into_files(spark, odd_dir, folder):
    raw = read_observations(spark, odd_dir)
    # Deliver the rows as three files; later corrections may arrive before
    # the rows they correct.
    parts = raw.withColumn("_p", F.pmod(F.xxhash64("geo", "tab_measure_label", "release_ts"), F.lit(3)))
    for p in range(3):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"batch{p}"))
        src = os.path.join(folder, f"batch{p}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(folder, f"observations-{p}.parquet"))
    return raw


def test_stream_ingest_equals_batch_and_survives_restart(spark, odd_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    raw = _split_into_files(spark, odd_dir, folder)
    cube_root = os.path.join(scratch_dir, "cube")
    ckpt = os.path.join(scratch_dir, "ckpt")
    stream = streams.observation_stream(spark, folder, "observations-*.parquet", 1)
    streams.start_cube_ingest(stream, cube_root, ckpt).awaitTermination()
    expected = ingest.ingest_observations(raw)
    assert same(ingest.read_cube(spark, cube_root), expected)
    # A restart on the same checkpoint sees no new file and changes nothing.
    stream2 = streams.observation_stream(spark, folder, "observations-*.parquet", 1)
    streams.start_cube_ingest(stream2, cube_root, ckpt).awaitTermination()
    assert same(ingest.read_cube(spark, cube_root), expected)


def test_stream_job_goes_on_where_it_stopped(spark, odd_dir, scratch_dir):
    """Files that arrive between two runs are added once; a second stream may feed the same cube."""
    parts, folder = os.path.join(scratch_dir, "parts"), os.path.join(scratch_dir, "incoming")
    os.makedirs(parts)
    os.makedirs(folder)
    raw = _split_into_files(spark, odd_dir, parts)
    arrive = lambda n, to: os.link(os.path.join(parts, f"observations-{n}.parquet"), os.path.join(to, f"observations-{n}.parquet"))
    arrive(0, folder)
    jobs.stream_observations_ingest(spark, folder)
    jobs.stream_quality_counts(spark, folder)
    arrive(1, folder)
    arrive(2, folder)
    assert same(jobs.stream_observations_ingest(spark, folder), ingest.ingest_observations(raw))
    assert same(jobs.stream_quality_counts(spark, folder), streams.quality_counts(raw))

    cube = os.path.join(scratch_dir, "shared-cube")
    for n in range(3):
        source = os.path.join(scratch_dir, f"source-{n}")
        os.makedirs(source)
        arrive(n, source)
        stream = streams.observation_stream(spark, source, "observations-*.parquet")
        streams.start_cube_ingest(stream, cube, os.path.join(scratch_dir, f"state-{n}")).awaitTermination()
    assert same(ingest.read_cube(spark, cube), ingest.ingest_observations(raw))


def test_stream_jobs_read_a_table_of_part_files(spark, odd_dir, scratch_dir):
    raw = read_observations(spark, odd_dir)
    raw.repartition(3).write.parquet(os.path.join(scratch_dir, "observations.parquet"))
    assert same(jobs.stream_quality_counts(spark, scratch_dir), streams.quality_counts(raw))
    assert same(jobs.stream_observations_ingest(spark, scratch_dir), ingest.ingest_observations(raw))


def test_stream_quality_counts_equal_batch(spark, odd_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    raw = _split_into_files(spark, odd_dir, folder)
    out = os.path.join(scratch_dir, "counts")
    ckpt = os.path.join(scratch_dir, "ckpt")
    stream = streams.observation_stream(spark, folder, "observations-*.parquet", 1)
    streams.start_quality_counts(stream, out, ckpt).awaitTermination()
    got = store.read_latest(spark, out)
    assert same(got, streams.quality_counts(raw))
    assert got.agg(F.sum("n_rows")).first()[0] == raw.count()
