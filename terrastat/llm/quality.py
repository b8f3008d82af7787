"""Quality rules: fixed limits, then boosted trees over statistics of a document.

The trees learn from labelled documents. Their score may only fall as a text has
more repeated lines, repeated phrases or symbols.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.tables import free_name
from terrastat.llm.trees import SHARES, Trees, boosted, fit, in_bins, sums
from terrastat.session import checkpoint_dir

LEAST_WORDS = 50
#: Percent of words in repeated phrases above which a text fails.
MOST_REPEATED = 50
#: Share of the good labelled documents that may be rejected.
LOST = 0.002

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features by name, and whether the score may rise (1), fall (-1) or both (0) with each.
FEATURES = {
    "words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "digits": 0,
    "capitals": 0, "punctuation": 0, "other_characters": 0, "words_a_line": 0, "distinct_words": 0,
}
_BLANKS = list(b" \t\n\x0b\x0c\r")
_SYMBOLS = list(b"#*$%&|<>")


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside 3-word phrases that occur more than once, and distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(ids) < 4:
        return 0, len(numbers)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 2**21:  # else three numbers fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again, hit = times[place] > 1, np.zeros(len(ids), bool)
    for i in range(3):
        hit[i : i + len(again)] |= again
    return int(hit.sum()), len(numbers)


def statistics(text: str | None) -> tuple:
    """The ``COUNTS`` and then the ``FEATURES`` of a text."""
    data = (text or "").encode()
    words = data.split()
    bytes_ = sum(np.bincount(np.frombuffer(data[i : i + 2**20], np.uint8), minlength=256) for i in range(0, max(len(data), 1), 2**20))
    lines = [line for line in data.split(b"\n") if line.strip()]
    again, distinct = repeated_words(words)
    chars = len(data) - int(bytes_[128:192].sum() + bytes_[_BLANKS].sum())
    counts = len(words), chars, int(bytes_[_SYMBOLS].sum()), len(lines) - len(set(lines)), again
    n, c = max(len(words), 1), max(chars, 1)
    return *counts, (
        float(np.log1p(len(words))), chars / n, counts[2] / n, counts[3] / max(len(lines), 1), again / n,
        bytes_[48:58].sum() / c, bytes_[65:91].sum() / c, bytes_[list(b".,;:!?")].sum() / n, bytes_[194:].sum() / c,
        len(words) / max(len(lines), 1), distinct / n,
    )


def _counted(docs: DataFrame, column: str, text: str) -> DataFrame:
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", features array<double>")
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=[*COUNTS, "features"])

    return docs.withColumn(column, count(F.col(text).cast("string")))


def learned(docs: DataFrame, labels: DataFrame) -> tuple[Trees, float]:
    """Trees fitted to all labelled documents, and the score from which a document is kept.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null: not used). The
    statistics of the documents stay on the executors, as bins of one byte; only sums
    over them reach the driver.
    """
    checkpoint_dir(docs.sparkSession)
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("good"))
    rows = _counted(docs.select("doc_id", "text"), "counted", "text").select("doc_id", "counted.features").join(chosen, "doc_id")
    rows = rows.select("features", "good").checkpoint()
    # Rounded, a feature has few distinct values, so exact quantiles of any number of rows fit in memory.
    cuts = [F.percentile(F.round(F.col("features")[i], 4), F.array(*map(F.lit, SHARES.tolist()))).alias(f) for i, f in enumerate(FEATURES)]
    share, goods, *cuts = rows.agg(F.avg("good"), F.count(F.when(F.col("good") == 1, 1)), *cuts).first()
    if share is None:
        return fit(np.zeros((0, len(FEATURES))), np.zeros(0), tuple(FEATURES.values())), -np.inf
    limits = [np.unique(cut) for cut in cuts]

    def bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"binned": [in_bins(np.stack(batch["features"]), limits).tobytes()], "good": [batch["good"].to_numpy(np.int8).tobytes()]})

    blocks = rows.mapInPandas(bins, "binned binary, good binary").coalesce(docs.sparkSession.sparkContext.defaultParallelism).rdd
    blocks = blocks.map(lambda b: (np.frombuffer(b.binned, np.uint8).reshape(-1, len(FEATURES)), np.frombuffer(b.good, np.int8))).persist()
    trees = boosted(lambda *grown: blocks.map(lambda b: sums(*b, *grown)).reduce(np.add), share, limits, tuple(FEATURES.values()))

    # How many good documents have each score, rounded down: few numbers, however many documents.
    middles = [np.append(cut, np.inf) for cut in limits]  # a value of each bin

    def scores(block: tuple[np.ndarray, np.ndarray]) -> Counter:
        binned, good = block
        values = np.stack([middle[column] for middle, column in zip(middles, binned[good == 1].T)], axis=1)
        return Counter(dict(zip(*(part.tolist() for part in np.unique(np.floor(trees.score(values) * 1000), return_counts=True)))))

    counted = sorted(blocks.map(scores).reduce(lambda a, b: a + b).items())
    blocks.unpersist()
    if not goods:
        return trees, -np.inf
    place = np.searchsorted(np.cumsum([n for _, n in counted]), int(LOST * goods), side="right")
    return trees, min(counted[place][0] / 1000, 0.0)


def with_quality(docs: DataFrame, trees: Trees, least: float, text: str = "text", result: str = "quality") -> DataFrame:
    """Add a struct column with the ``COUNTS``, ``base_failed``, ``score`` and ``kept`` of each document.

    ``base_failed``: under 50 words, or over half of them in repeated phrases. Others
    are kept if the trees give them ``least`` or more. A null text has no words.
    ``result`` replaces a column of that name.
    """
    held = docs.sparkSession.sparkContext.broadcast(trees)

    # Counts and score come from one function, so that a task needs one Python process.
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        judged = pd.DataFrame([statistics(t) for t in texts], columns=[*COUNTS, "features"])
        features = np.stack(judged.pop("features")) if len(judged) else np.zeros((0, len(FEATURES)))
        return judged.assign(score=held.value.score(features))

    counted = free_name(docs, "counted")
    out = docs.withColumn(counted, judge(F.col(text).cast("string")))
    words, again = F.col(counted)["n_words"], F.col(counted)["n_repeat_words"]
    failed = (words < LEAST_WORDS) | (100 * again > MOST_REPEATED * words)
    verdict = F.struct(
        *(F.col(counted)[c].alias(c) for c in COUNTS), failed.alias("base_failed"), F.col(counted)["score"].alias("score"),
        (~failed & (F.col(counted)["score"] >= least)).alias("kept"),
    )
    return out.withColumn(result, verdict).drop(counted)
