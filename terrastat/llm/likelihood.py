"""Score documents by their subword likelihood, summed over all segmentations.

The pieces are those of an existing vocabulary; how often each is used is learned from
the words of part of the documents (:mod:`terrastat.llm.lattice`). No piece goes across
a blank, so the probability of a text is that of its words and of its end.

A second score mixes in whole words: one seen in training has its share of the training
words, less a discount, and the discounts go to all words by their subword likelihood.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.lattice import Lattice, load_pieces
from terrastat.llm.tables import kept

#: Most words of which every executor knows the scores; the others are joined.
KNOWN_WORDS = 300_000
#: Turns in which the use of the pieces is learned.
TURNS = 2
SMOOTHING = 0.1
#: Texts whose words are held at once.
TEXTS = 500
SUMS = ("n_known", "base_score", "score", "mixed_score")


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def _lexicon(docs: DataFrame) -> DataFrame:
    """``word`` and ``times``, its count in the training documents, for every word."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for frame in frames:
            for text, held_out in zip(frame["text"], frame["held_out"]):
                words = words_of(text)
                if held_out:
                    for word in words:
                        seen[word] += 0
                else:
                    seen.update(words)
                if len(seen) > KNOWN_WORDS:
                    yield pd.DataFrame(seen.items(), columns=["word", "times"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "times"])

    counted = docs.select("text", "held_out").mapInPandas(count, "word binary, times long")
    return counted.groupBy("word").agg(F.sum("times").alias("times"))


def _learned(lattice: Lattice, lexicon: DataFrame) -> Lattice:
    """The lattice with piece weights from the training words, each as often as it occurs."""
    for _ in range(TURNS):
        held = lexicon.sparkSession.sparkContext.broadcast(lattice)

        def used(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = sum(held.value.usage(frame["word"].tolist(), frame["times"].to_numpy()) for frame in frames if len(frame))
            if np.ndim(total):
                yield pd.DataFrame({"piece": np.arange(len(total)), "used": total})

        rows = lexicon.where("times > 0").mapInPandas(used, "piece int, used double")
        weights = np.full(len(lattice.pieces), SMOOTHING)
        for piece, share in rows.groupBy("piece").agg(F.sum("used")).collect():  # as many as pieces
            weights[piece] += share
        lattice = Lattice(lattice.pieces, weights)
    return lattice


def _scored(lexicon: DataFrame, lattice: Lattice, totals: dict) -> DataFrame:
    """The lexicon with the log10 probability of each word by its pieces, and mixed with its share of the words."""
    words, distinct, once, twice = (totals[k] or 0 for k in ("words", "distinct", "once", "twice"))
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    held = lexicon.sparkSession.sparkContext.broadcast(lattice)

    def score(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            logs = pieces = held.value.log_likelihoods(frame["word"].tolist())
            if words:
                own = np.maximum(frame["times"].to_numpy() - discount, 0) / words
                with np.errstate(divide="ignore"):
                    logs = np.logaddexp(np.log(own), np.log(discount * distinct / words) + logs)
            yield frame.assign(score=pieces / np.log(10), mixed_score=logs / np.log(10))

    return lexicon.mapInPandas(score, "word binary, times long, score double, mixed_score double")


def score_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Log10 probability of every whole text, and that of a plain word model.

    ``docs`` has ``doc_id``, ``text`` and ``held_out`` (true: not learned from; null
    counts as false). ``vocabulary`` is a sentencepiece model file, read on the
    driver only. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (words by
    their smoothed training count), ``score`` (over all segmentations of the text into
    pieces) and ``mixed_score`` (pieces and whole words).

    A null text is as an empty one: only its end is scored. Repeated rows are
    scored each. Without training documents the pieces have weights by their rank.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    lexicon = kept(_lexicon(docs))
    seen = F.when(F.col("times") > 0, F.lit(1))
    totals = lexicon.agg(
        F.sum("times").alias("words"), F.sum(seen).alias("distinct"),
        F.sum((F.col("times") == 1).cast("int")).alias("once"), F.sum((F.col("times") == 2).cast("int")).alias("twice"),
    ).first().asDict()
    texts = docs.where(~F.col("held_out")).count()
    tokens = (totals["words"] or 0) + texts
    size = tokens + SMOOTHING * ((totals["distinct"] or 0) + (texts > 0) + 1)
    ending = (texts + SMOOTHING) / (tokens + 2 * SMOOTHING)  # share of ends among tokens; words have the rest

    lattice = _learned(Lattice(load_pieces(vocabulary)), lexicon)
    lexicon = kept(_scored(lexicon, lattice, totals))
    base = F.log10((F.col("times") + SMOOTHING) / (size or 1))
    lexicon = lexicon.select(
        "word", "times", (F.col("times") > 0).cast("long").alias("n_known"), base.alias("base_score"),
        *((F.col(c) + float(np.log10(1 - ending))).alias(c) for c in ("score", "mixed_score")),
    )
    often = F.col("times") > tokens / KNOWN_WORDS  # holds for at most KNOWN_WORDS
    table = [tuple(r) for r in lexicon.where(often).select("word", *SUMS).collect()]
    end = (int(texts > 0), float(np.log10((texts + SMOOTHING) / (size or 1))), *[float(np.log10(ending))] * 2)
    tallied = _tallied(docs.withColumn("row", F.monotonically_increasing_id()), table, end)
    rest = lexicon.where(~often).select("word", *(F.col(c).alias(f"{c}_each") for c in SUMS))
    joined = tallied.join(rest, "word", "left")
    both = (F.sum(F.col(c) + F.coalesce(F.col("times") * F.col(f"{c}_each"), F.lit(0))).alias(c) for c in SUMS)
    out = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), *both
    )
    return out.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "mixed_score")


def _tallied(docs: DataFrame, table: list[tuple], end: tuple) -> DataFrame:
    """For each text one row with the sums over its end and its frequent words, and one for each other word.

    The first has a key that is no word, so that the join spreads these rows.
    """
    index = {bytes(row[0]): i for i, row in enumerate(table)}
    held = docs.sparkSession.sparkContext.broadcast((index, np.array([r[1:] for r in table] or [(0,) * len(SUMS)], float)))

    def tally(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, values = held.value
        for frame in (f.iloc[i : i + TEXTS] for f in frames for i in range(0, len(f), TEXTS)):
            heads, rest = [], []
            for row, text in zip(frame["row"], frame["text"]):
                words = words_of(text)
                at = np.fromiter(map(index.get, words, repeat(-1)), np.int64, len(words))
                known, *scores = values[at[at >= 0]].sum(axis=0) + end
                heads.append((row, b" %d" % row, 0, len(words) + 1, int(known), *scores))
                others = Counter(words[i] for i in np.flatnonzero(at < 0))
                rest.extend((row, word, times, 0, 0, 0.0, 0.0, 0.0) for word, times in others.items())
            names = ["row", "word", "times", "n_tokens", *SUMS]
            yield pd.DataFrame(heads, columns=names).assign(doc_id=frame["doc_id"].to_numpy(), held_out=frame["held_out"].to_numpy())
            if rest:
                yield pd.DataFrame(rest, columns=names).assign(doc_id=None, held_out=None)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(
        tally, "row long, word binary, times long, n_tokens long, n_known long, base_score double, score double, "
        f"mixed_score double, doc_id {kind}, held_out boolean"
    )
