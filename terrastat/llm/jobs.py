"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns one row per document.

The folder holds ``documents.parquet`` and, for some jobs, ``benchmark.parquet`` and
``labels.parquet``; the URL filter reads ``page_fetches.parquet`` and
``url_lists.parquet``. Jobs that need a tokenizer's vocabulary find its file in
``vocabularies``, which defaults to the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.audit import filter_interactions, repeats_earlier
from terrastat.llm.bpe import token_count
from terrastat.llm.contamination import find_passages
from terrastat.llm.infilling import restored, with_infilling
from terrastat.llm.likelihood import score_documents
from terrastat.llm.mixture import copies, preference, word_count
from terrastat.llm.neardup import near_duplicates
from terrastat.llm.overlap import overlapping
from terrastat.llm.passages import without_repeated_passages
from terrastat.llm.privacy import with_personal_data
from terrastat.llm.quality import learned, with_quality
from terrastat.llm.shards import sharded
from terrastat.llm.urls import listed_intervals, with_url_verdicts

#: Kinds of personal data that are counted and digested, in this order.
KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def lattice_likelihood(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Log10 probability of every document; a tenth of them, by a hash of their ids, isn't learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(docs.withColumn("held_out", held_out), _vocabulary(vocabularies, "piece_bpe_32k.model"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside passages of benchmark items, and a digest of the items found."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, _table(spark, data_dir, "benchmark"))
    hits = F.size("found.hits").cast("long")
    return found.select(
        "doc_id", "found.n_words", hits.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str, vocabularies: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and byte-pair tokens of every document, and whether it has over ``limit`` tokens."""
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), _vocabulary(vocabularies, "byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by 3-word shingles at a similarity of 85 %."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 1, 2 and 3 takes from every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = copies(docs.withColumn("preference", preference(F.col("size"))))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    judged = with_quality(docs, *learned(docs, _table(spark, data_dir, "labels")))
    return judged.select("doc_id", "quality.*")


def shard_places(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharded(docs, shards, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the plain kinds."""
    docs = with_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: s["kind"].isin(*KINDS) & (F.coalesce(s["digits"], F.lit(16)) >= 16))
    docs = docs.select("doc_id", "personal_data", plain.alias("plain"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(count, KINDS), F.sha2(_written(F.col("plain")), 256).alias("base_sha256"), _written(F.col("personal_data")).alias("spans"))


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_lines", "n_removed", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fetched page whether a list named it at that time, and the entry and list that decide."""
    fetches = _table(spark, data_dir, "page_fetches").select("fetch_id", "url", "fetched_at")
    return with_url_verdicts(fetches, listed_intervals(_table(spark, data_dir, "url_lists")))


def infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    docs = with_infilling(_table(spark, data_dir, "documents").select("doc_id", "text"))
    form, output = F.col("infilling.form"), F.col("infilling.output")
    return docs.select(
        "doc_id", F.col("infilling.n_units").alias("n"), form.alias("form"), "infilling.prefix_chars", "infilling.middle_chars",
        F.sha2(output.cast("binary"), 256).alias("output_sha256"), F.sha2(restored(form, output).cast("binary"), 256).alias("restored_sha256"),
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and together, in every order.

    A: under 200 words. B: under half of the words distinct. C: over 2 % capitals A-Z.
    D: holds one of #$%&*|. E: the same text as a document with a smaller id. Labels of
    good and toxic documents show what the removal costs and gains.
    """
    text, n_words = F.coalesce("text", F.lit("")), F.col("n_words")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text", words.alias("words"))
    docs = repeats_earlier(docs.select(
        "doc_id", "source", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length(text).alias("length"), F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("n_capitals"), text.rlike(r"[#$%&*|]").alias("has_symbol"),
    )).drop("text")
    marks = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost")
    )
    filters = {
        "A": n_words < 200, "B": 100 * F.col("n_distinct") < 50 * n_words, "C": 100 * F.col("n_capitals") > 2 * F.col("length"),
        "D": F.col("has_symbol"), "E": F.col("repeated"),
    }
    return filter_interactions(docs.join(marks, "doc_id", "left"), filters, "source", ["good_lost", "toxic_lost"])


def phrase_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by shared 4-word phrases at a similarity of 85 %."""
    return overlapping(_table(spark, data_dir, "documents"), words=4, percent=85)
