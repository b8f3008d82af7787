"""Near-duplicate documents by an inverted join over MinHash coordinates.

Every distinct text has a signature of ``COORDINATES`` minima. A pair of similar
texts agrees in at least ``needed`` of them, so it also agrees in one of the
``COORDINATES - needed + 1`` rarest: only these are posted, each under its
coordinate and value, and the frequent rest is skipped when posting lists are
merged and counted from the signatures instead. Pairs with enough agreeing
coordinates are confirmed on their full sets of word shingles.

No list of pairs is ever made: posting lists are dealt into blocks, and a
block returns only the links that join what was not joined before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.components import components
from terrastat.llm.tables import kept, runs_of, small_side

COORDINATES = 32
#: Chance that a pair just similar enough has fewer agreeing coordinates than asked for.
MISSED = 1e-6
#: Most coordinate values of which the frequency is known everywhere; the others are rare.
KNOWN_VALUES = 100_000
#: Texts that are compared with each other in one task, about.
BLOCK = 1000

_FACTORS = np.random.default_rng(7).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = np.arange(COORDINATES, dtype=np.int64)


def shingle_codes(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit codes of the distinct runs of ``words`` words; of a shorter text, of all its words."""
    tokens = (text or "").encode().lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    length = min(words, len(codes))
    if not length:
        return codes
    out = np.zeros(len(codes) - length + 1, np.uint64)
    for i in range(length):
        out = out * _STEP + codes[i : i + len(out)]
    return np.unique((out ^ (out >> np.uint64(32))) * _STEP)


def signature(codes: np.ndarray) -> np.ndarray:
    """Coordinate and minimum, as one number, for each coordinate of a set that isn't empty."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(codes), 4096):
        np.minimum(least, (codes[start : start + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.int64) + (_COLUMNS << 32)


def agreements_needed(percent: int) -> int:
    """Agreeing coordinates that a pair of this similarity has but for a chance of ``MISSED``."""
    p, below = percent / 100, 0.0
    for count in range(COORDINATES + 1):
        below += comb(COORDINATES, count) * p**count * (1 - p) ** (COORDINATES - count)
        if below > MISSED:
            return max(1, count)
    return COORDINATES


def joining_links(ids: np.ndarray, sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join different groups, and no more of them than join."""
    sizes = np.array([len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(place, kind="stable")]
    first, ends = np.cumsum(count) - count, np.cumsum(sizes)
    groups, links = groups.copy(), []
    for i, end in enumerate(ends):
        if (groups == groups[i]).all():
            continue
        own = place[end - sizes[i] : end]
        held = count[own]
        at = np.repeat(first[own] - (np.cumsum(held) - held), held) + np.arange(held.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(near & (groups != groups[i])):
            if groups[j] != groups[i]:
                links.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    def sketch(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                codes = shingle_codes(text, words)
                rows.append((len(codes), xxhash.xxh3_128_digest(codes), signature(codes)) if len(codes) else (0, None, None))
            sketches = pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"], index=frame.index)
            yield pd.concat([frame[["doc_id"]], sketches], axis=1)

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, digest binary, signature array<long>")


def _rarest_first(classes: DataFrame) -> DataFrame:
    """The signatures with their values in one order for all: those known as frequent last."""
    values = classes.count() * COORDINATES
    known = classes.select(F.explode("signature").alias("value")).groupBy("value").count()
    known = known.where(F.col("count") > values / KNOWN_VALUES).orderBy("value").collect()  # at most KNOWN_VALUES
    held = classes.sparkSession.sparkContext.broadcast(np.array([tuple(r) for r in known], np.int64).reshape(-1, 2))

    @F.pandas_udf("array<long>")
    def ranked(signatures: pd.Series) -> pd.Series:
        values = np.stack(signatures.to_numpy()) if len(signatures) else np.zeros((0, COORDINATES), np.int64)
        often = np.zeros_like(values)
        if len(held.value):
            at = np.minimum(np.searchsorted(held.value[:, 0], values), len(held.value) - 1)
            often = np.where(held.value[at, 0] == values, held.value[at, 1], 0)
        return pd.Series(list(np.take_along_axis(values, np.lexsort((values, often), axis=1), axis=1)))

    return classes.select("doc_id", ranked("signature").alias("ranked"))


def _shingles_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of the wanted documents."""

    @F.pandas_udf("binary")
    def codes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_codes(t, words).tobytes() for t in texts], dtype=object)

    return docs.join(small_side(wanted.select("doc_id")), "doc_id", "left_semi").select("doc_id", codes("text").alias("shingles"))


def _linked(members: DataFrame, key: list[str], percent: int) -> DataFrame:
    """Links among the rows (``doc_id``, ``component``, ``shingles``) that share a key."""

    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs_of(frames, key):
            if len(run["doc_id"]) > 1:
                sets = [np.frombuffer(s, np.uint64) for s in run["shingles"]]
                if found := joining_links(run["doc_id"], sets, run["component"], percent):
                    yield pd.DataFrame(found, columns=["a", "b"])

    return _together(members, key).mapInPandas(link, "a long, b long")


def _together(rows: DataFrame, key: list[str]) -> DataFrame:
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *key).sortWithinPartitions(*key)


def _unsettled(members: DataFrame, needed: int) -> DataFrame:
    """Members of a block pair that may be similar to a text of another component there.

    A pair is looked at only under the most frequent posted value that it shares,
    so that a large group meets in few lists, and not if both were compared before
    (``home``).
    """
    key, posted = ["value", "low", "high"], COORDINATES - needed + 1

    def settle(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs_of(frames, key):
            component, home, block = run["component"], run["home"], run["block"]
            if (component == component[0]).all():
                continue
            ranked = np.stack(run["ranked"])
            plain = np.take_along_axis(ranked, np.argsort(ranked >> 32, axis=1), axis=1)
            used = np.zeros(len(ranked), bool)
            for i in range(len(ranked) - 1):
                other = np.flatnonzero((component[i + 1 :] != component[i]) & (home[i + 1 :] != home[i])) + i + 1
                if run["low"][0] != run["high"][0]:
                    other = other[block[other] != block[i]]
                other = other[(plain[other] == plain[i]).sum(axis=1) >= needed]
                if len(other):
                    last = ranked[i, posted - 1 :: -1]
                    shared = (ranked[other][:, None, :posted] == last[None, :, None]).any(axis=2)
                    other = other[last[shared.argmax(axis=1)] == run["value"][0]]
                    used[other] = True
                    used[i] |= len(other) > 0
            if used.any():
                yield pd.DataFrame({c: run[c][used] for c in [*key, "doc_id", "component"]})

    return _together(members, key).mapInPandas(settle, "value long, low int, high int, doc_id long, component long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Size and component of every document.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Two documents are linked if their sets of distinct ``words``-word shingles
    (A-Z lower-cased, split at ASCII blanks) have a Jaccard similarity of
    ``percent`` or more. Returns one row per document with ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` it reaches) and
    ``kept`` (whether it is that one).

    A text with fewer words is one shingle. Null, empty and blank texts have
    none and are linked with nothing. Rows that share a ``doc_id`` are one
    document; a row without one stays alone, with a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = kept(_sketched(docs, words))
    first = F.min(F.struct("doc_id", "signature")).alias("first")
    classes = kept(sketched.where("digest is not null and doc_id is not null").groupBy("digest").agg(first).select("digest", "first.*"))
    needed = agreements_needed(percent)
    ranked = kept(_rarest_first(classes))

    # A text with fewer than ``needed`` values that others have as well is similar to none.
    values = ranked.select("doc_id", F.posexplode("ranked").alias("place", "value"))
    lists = values.groupBy("value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = kept(values.join(lists, "value"))
    posted = F.col("place") <= COORDINATES - needed

    # First each text meets a block of the longest list that it is in.
    longest = F.max(F.when(posted, F.struct("size", "value"))).alias("longest")
    homes = shared.groupBy("doc_id").agg(longest, F.count(F.lit(1)).alias("common"))
    homes = homes.where((F.col("common") >= needed) & F.col("longest").isNotNull()).select("doc_id", "longest.*")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    homes = kept(homes.select("doc_id", "value", F.pmod(F.xxhash64("doc_id"), blocks).cast("int").alias("block")))
    shingles = kept(_shingles_of(docs, homes, words))
    met = homes.join(shingles, "doc_id").withColumn("component", F.col("doc_id"))
    links = kept(_linked(met, ["value", "block"], percent))

    # Then lists that still hold several components are compared block by block.
    found = components(links).withColumnRenamed("node", "doc_id")
    placed = homes.select("doc_id", F.xxhash64("value", "block").alias("home")).join(found, "doc_id", "left")
    placed = kept(placed.withColumn("component", F.coalesce("component", "doc_id")))
    members = kept(shared.where(posted).drop("place").join(placed, "doc_id"))
    split = members.groupBy("value").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    members = members.join(split.where("least < most").select("value"), "value").withColumn("blocks", blocks)
    members = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.join(ranked, "doc_id").select(
        "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "component", "home", "block", "ranked"
    )
    open_pairs = kept(_unsettled(members, needed))
    more = _linked(open_pairs.join(shingles, "doc_id"), ["value", "low", "high"], percent)
    found = components(links.unionByName(more))

    named = classes.join(found, F.col("doc_id") == F.col("node"), "left")
    named = named.select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    return _with_components(sketched, named)


def _with_components(sketched: DataFrame, named: DataFrame) -> DataFrame:
    out = sketched.join(named, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, the one with the smallest ``doc_id``.

    Documents linked with nothing stay, also empty ones and those without an id. Of
    rows that share an id one stays.
    """
    groups = kept(near_duplicates(docs, words, percent))
    dropped = small_side(kept(groups.where("not kept").select("doc_id").distinct()))
    left = docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
    repeated = kept(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    repeated = small_side(repeated)
    same = left["doc_id"] == repeated["doc_id"]
    return left.join(repeated, same, "left_anti").unionByName(left.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
