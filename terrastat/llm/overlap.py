"""Documents that share most of their word phrases, by signatures over a divided domain.

All possible phrases are dealt into parts by their hash. Two similar sets differ in few
phrases, and so in few parts: among small groups of parts, at least one group has all but
``SPARE`` parts in common. Each set therefore posts, for every group, each subset of parts
that leaves out ``SPARE`` of them; similar sets post at least one signature in common.
How many groups are needed follows from the sizes, so sets are handled in bands of nearly
equal size, each band with the one below it.

Sets with a common signature are first compared with the first of them. What is still
apart then is compared pair by pair through outlines: small histograms that prove nearly
all dissimilar pairs dissimilar. The few pairs left are checked on their full sets. No
list of pairs within a group is ever made, and no similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.components import components
from terrastat.llm.neardup import shingle_codes
from terrastat.llm.tables import kept, runs_of, small_side

#: Parts of a group, and how many of them a signature leaves out.
PARTS, SPARE = 2, 1
#: Bytes of outlines of one signature that a task compares with each other, about.
BLOCK = 2**22
#: Rows up to which a single column of numbers, eight bytes a row, is sent to every executor.
NUMBERS = 4_000_000

#: The last bits of a signature hold the number of its band, which is below this.
_BANDS = 2**12
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


class Bands:
    """Set sizes in bands, such that similar sets lie in the same or in neighbouring bands."""

    def __init__(self, percent: int):
        self.percent, ends = percent, [0]
        while ends[-1] < 2**31:
            ends.append(max(ends[-1] * 100 // min(percent, 99), ends[-1] + 1))
        self.ends = np.array(ends)

    def numbers(self, size: int) -> tuple[int, int]:
        """The band of a set, in which it meets smaller ones, and the next, in which it meets larger ones."""
        band = int(np.searchsorted(self.ends, size))
        return band, band + 1

    def signatures(self, codes: np.ndarray) -> np.ndarray:
        """Signatures of a set; their last bits are the band's number."""
        found = [np.zeros(0, np.uint64)]
        for band in self.numbers(len(codes)):
            differences = int(2 * self.ends[band] * (100 - self.percent) // (100 + self.percent))
            if differences:
                marks = _subsets(codes, differences) * _MIX
                found.append((marks ^ (marks >> np.uint64(32))) & ~np.uint64(_BANDS - 1) | np.uint64(band))
        return np.concatenate(found).view(np.int64)

    def outlines(self, codes: np.ndarray) -> list[tuple[int, bytes]]:
        """For both bands, the number and a bit for each of some bins: whether an odd number of phrases falls in it.

        Two outlines never differ in more bits than the sets do in phrases.
        """
        found = []
        for band in self.numbers(len(codes)):
            width = 2 * int(self.ends[band])
            held = np.bincount((codes % np.uint64(width)).astype(np.int64), minlength=width)
            found.append((band, np.packbits(held.astype(np.uint8) & 1).tobytes()))
        return found


def _subsets(codes: np.ndarray, differences: int) -> np.ndarray:
    """One number for what a set holds in each subset of parts, so that sets with at most so many differences share one.

    Some more groups than needed are made. As long as no more groups than these have a
    subset without any phrase, such subsets are left out: then another one is shared.
    """
    more = differences // 16
    groups = differences // (SPARE + 1) + 1 + more
    part = ((codes >> np.uint64(32)) * np.uint64(groups * PARTS) >> np.uint64(32)).astype(np.int64)
    held = np.bincount(part, minlength=groups * PARTS).reshape(groups, PARTS)
    content = np.bincount(part, (codes & _LOW).astype(float), groups * PARTS).astype(np.uint64).reshape(groups, PARTS)
    number, marks, filled = np.arange(groups, dtype=np.uint64), [], []
    for subset in combinations(range(PARTS), PARTS - SPARE):
        mark = number = number + np.uint64(groups)
        for column in subset:
            mark = mark * _MIX + content[:, column]
        marks.append(mark)
        filled.append(held[:, subset].any(axis=1))
    marks, filled = np.stack(marks), np.stack(filled)
    return marks[filled] if (~filled).any(axis=0).sum() <= more else marks.ravel()


def _with_signatures(docs: DataFrame, words: int, bands: Bands) -> DataFrame:
    def sign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                codes = shingle_codes(text, words)
                if len(codes):
                    outlines = [{"band": band, "outline": outline} for band, outline in bands.outlines(codes)]
                    rows.append((len(codes), xxhash.xxh3_128_digest(codes), bands.signatures(codes), outlines))
                else:
                    rows.append((0, None, None, None))
            signed = pd.DataFrame(rows, columns=["n_shingles", "digest", "signatures", "outlines"], index=frame.index)
            yield pd.concat([frame[["doc_id"]], signed], axis=1)

    outlines = "array<struct<band: int, outline: binary>>"
    return docs.mapInPandas(sign, f"doc_id long, n_shingles long, digest binary, signatures array<long>, outlines {outlines}")


def _apart(outlines: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many bits outlines, a row each, differ from another or from the same row of others."""
    return np.bitwise_count(outlines ^ other).sum(axis=-1, dtype=np.int64)


def _perhaps(pairs: DataFrame, outlined: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that their outlines in a band don't prove dissimilar."""

    @F.pandas_udf("boolean")
    def near(sizes: pd.Series, first: pd.Series, second: pd.Series) -> pd.Series:
        apart = [_apart(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)) for a, b in zip(first, second)]
        return (100 + percent) * pd.Series(apart, dtype="int64") <= (100 - percent) * sizes

    def named(end: str) -> DataFrame:
        return outlined.select("band", F.col("doc_id").alias(end), F.col("n_shingles").alias(f"size_{end}"), F.col("outline").alias(f"of_{end}"))

    joined = pairs.join(named("a"), ["band", "a"]).join(named("b"), ["band", "b"])
    return joined.where(near(F.col("size_a") + F.col("size_b"), "of_a", "of_b")).select("a", "b").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar by their full sets."""

    @F.pandas_udf("binary")
    def phrases(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_codes(t, words).tobytes() for t in texts], dtype=object)

    @F.pandas_udf("boolean")
    def similar(first: pd.Series, second: pd.Series) -> pd.Series:
        verdicts = []
        for a, b in zip(first, second):
            common = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            verdicts.append(100 * common >= percent * ((len(a) + len(b)) // 8 - common))
        return pd.Series(verdicts, dtype=bool)

    pairs = kept(pairs)
    wanted = kept(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = kept(docs.join(small_side(wanted), "doc_id", "left_semi").select("doc_id", phrases("text").alias("shingles")))
    named = lambda end: sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"of_{end}"))
    return kept(small_side(pairs).join(named("a"), "a").join(named("b"), "b").where(similar("of_a", "of_b")).select("a", "b"))


def _still_apart(members: DataFrame) -> DataFrame:
    """Members of the signatures under which several components meet, dealt into blocks to compare.

    Only texts outside the largest component of a signature need to meet all others, so
    only they are copied, to each of its blocks.
    """
    sizes = members.groupBy("signature", "component").agg(F.count(F.lit(1)).alias("size"), F.max("n_shingles").alias("longest"))
    sizes = sizes.groupBy("signature").agg(
        F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("size"), F.max("longest").alias("longest"), F.count(F.lit(1)).alias("parts")
    )
    blocks = lambda rows: F.ceil(rows * F.col("longest") / 4 / BLOCK).cast("int")
    inner = F.when(blocks(F.col("size")) > 1, blocks(F.col("largest.size"))).otherwise(0)
    split = sizes.where("parts > 1").withColumn("inner", inner)
    others = F.col("size") - F.when(F.col("inner") > 0, F.col("largest.size")).otherwise(0)
    split = kept(split.select("signature", F.col("largest.component").alias("main"), "inner", blocks(others).alias("outer")))

    members = members.join(small_side(split), "signature")
    is_inner, spread = (F.col("component") == F.col("main")) & (F.col("inner") > 0), F.xxhash64("doc_id")
    own = F.when(is_inner, F.pmod(spread, F.greatest("inner", F.lit(1)))).otherwise(F.col("inner") + F.pmod(spread, "outer")).cast("int")
    met = F.sequence(F.when(is_inner, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    members = members.select("signature", "band", "doc_id", "n_shingles", "component", own.alias("block"), F.explode(met).alias("other"))
    return members.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("other")


def _undecided(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components in a block that their outlines don't prove dissimilar."""
    key = ["signature", "low", "high"]

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs_of(frames, key):
            component, block, size = run["component"], run["block"], run["n_shingles"]
            if (component == component[0]).all():
                continue
            outlines, within = np.stack([np.frombuffer(o, np.uint8) for o in run["outline"]]), run["low"][0] == run["high"][0]
            for i in range(len(component) - 1):
                other = np.flatnonzero((component[i + 1 :] != component[i]) & (within | (block[i + 1 :] != block[i]))) + i + 1
                other = other[(100 + percent) * _apart(outlines[other], outlines[i]) <= (100 - percent) * (size[other] + size[i])]
                if len(other):
                    yield pd.DataFrame({"a": run["doc_id"][i], "b": run["doc_id"][other]})

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(parts, *key).sortWithinPartitions(*key).mapInPandas(compare, "a long, b long").distinct()


def overlapping(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Set size and component of every document.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored. Two
    documents are linked if their sets of distinct ``words``-word phrases (A-Z
    lower-cased, split at ASCII blanks) have a Jaccard similarity of ``percent`` or more.
    Returns a row for each document with ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest ``doc_id`` that it reaches by links.

    A text with fewer words is one phrase. Null, empty and blank texts have none and are
    linked with nothing. A repeated row belongs where the first one does; a row
    without an id neither links others nor has a component.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent is above 0, and 100 at most")
    bands = Bands(percent)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = kept(_with_signatures(docs, words, bands))
    texts = kept(signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")))

    posted = signed.join(small_side(texts), ["digest", "doc_id"], "left_semi").select(F.explode("signatures").alias("signature"), "doc_id", "n_shingles")
    shared = kept(posted.groupBy("signature").count().where("count > 1").select("signature"))
    members = kept(posted.join(small_side(shared, NUMBERS), "signature"))
    members = members.withColumn("band", F.pmod("signature", F.lit(_BANDS)).cast("int"))
    outlined = signed.select("doc_id", F.inline("outlines"))

    # First each text meets the first one of every signature that it posts.
    first = members.groupBy("signature").agg(F.min("doc_id").alias("a"))
    members = kept(members.join(first, "signature").where("a < doc_id"))
    pairs = members.select("band", "a", F.col("doc_id").alias("b")).distinct()
    links = _confirmed(_perhaps(pairs, signed.select("doc_id", "n_shingles", F.inline("outlines")), percent), docs, words, percent)

    # Then the others of a signature meet, as far as they are still apart.
    found = components(links).withColumnRenamed("node", "doc_id")
    placed = members.drop("a").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = _still_apart(kept(placed)).join(outlined, ["doc_id", "band"])
    more = _confirmed(_undecided(apart, percent), docs, words, percent)

    found = components(links.unionByName(more))
    named = texts.join(found, F.col("doc_id") == F.col("node"), "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    named = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"))
