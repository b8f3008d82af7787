"""What each filter of a chain removes, in whatever order the filters are applied.

A document that fails some filters survives exactly those subsets of the filters that
hold none of them. Its survival word has one bit for each subset: 32 for five filters.
Counting each bit over many words gives the survivors of every subset at once, and from
these follow the counts of every step of every order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.tables import free_name

#: Filters that one survival word can hold.
MOST_FILTERS = 5


def survival_words(filters: int) -> np.ndarray:
    """The survival word for each combination of failed filters, given as a sum of powers of two."""
    subsets = np.arange(2**filters)
    survives = (subsets[:, None] & subsets) == 0
    return (survives * (1 << subsets)).sum(axis=1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Three words at a time are added bit by bit: their sum stays at its weight, the
    carry goes on to the next one, until at most two words are left of each weight.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carried = [words[:0]]
        while len(words) > 2:
            third = -(-len(words) // 3)
            a, b, c = np.append(words, np.zeros(3 * third - len(words), np.uint32)).reshape(3, third)
            carried.append((a & b) | (c & (a ^ b)))
            words = a ^ b ^ c
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carried), 2 * weight
    return counts


def survivors(docs: DataFrame, filters: int, labels: list[str]) -> DataFrame:
    """Documents of each part that survive each subset of the filters, in all and by label.

    ``docs`` has ``part`` (string), ``failed`` (the failed filters as a sum of powers of
    two) and a boolean column for each label. Returns ``part``, ``subset`` and one count
    for all documents (``every``) and for each label.
    """
    words = survival_words(filters)

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, rows in frame.groupby("part"):
                word = words[rows["failed"].to_numpy()]
                counts = {"every": positional_counts(word)} | {x: positional_counts(word[rows[x].to_numpy(bool)]) for x in labels}
                yield pd.DataFrame({"part": part, "subset": np.arange(32, dtype=np.int32)} | counts)[: 2**filters]

    columns = ["every", *labels]
    counted = docs.select("part", "failed", *labels).mapInPandas(count, "part string, subset int, " + ", ".join(f"{c} long" for c in columns))
    return counted.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in columns))


def audit_steps(counts: DataFrame, names: str, labels: list[str]) -> DataFrame:
    """Every step of every order of the filters, from the result of :func:`survivors`.

    ``names`` has one letter for each filter. Returns ``part``, ``filter_order``,
    ``step`` and the documents that the step keeps (``kept``), removes (``removed``),
    would remove if earlier steps had not (``redundant``) and that only its filter
    removes (``unique_fails``); for each label the documents it removes; and
    ``shapley``, what its filter removes over all orders together.
    """
    columns, order, step = ["every", *labels], F.col("filter_order"), F.col("step")
    held = F.map_from_entries(F.collect_list(F.struct("subset", F.struct(*columns))))
    orders = F.split(F.lit(",".join(map("".join, permutations(names)))), ",")
    steps = counts.groupBy("part").agg(held.alias("held"))
    steps = steps.select("part", "held", F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))

    def first(filters: Column) -> Column:
        """The first so many filters of the order, as a sum of powers of two."""
        return sum((F.when(F.locate(x, order) <= filters, 1 << i).otherwise(0) for i, x in enumerate(names)), F.lit(0))

    before, after, everything = first(step - 1), first(step), 2 ** len(names) - 1
    steps = steps.select(
        "part", "filter_order", "step", F.substring(order, step, F.lit(1)).alias("name"), F.col("held")[before].alias("before"),
        F.col("held")[after].alias("after"), F.col("held")[0]["every"].alias("whole"), F.col("held")[after - before]["every"].alias("passing"),
        F.col("held")[F.lit(everything) - after + before]["every"].alias("others"), F.col("held")[everything]["every"].alias("left"),
    )
    removed = F.col("before.every") - F.col("after.every")
    return steps.select(
        "part", "filter_order", "step", F.col("after.every").alias("kept"), removed.alias("removed"),
        (F.col("whole") - F.col("passing") - removed).alias("redundant"), (F.col("others") - F.col("left")).alias("unique_fails"),
        *((F.col(f"before.{x}") - F.col(f"after.{x}")).alias(x) for x in labels),
        F.sum(removed).over(Window.partitionBy("part", "name")).alias("shapley"),
    )


def repeats_earlier(docs: DataFrame, id: str = "doc_id", text: str = "text", result: str = "repeated") -> DataFrame:
    """Add whether a smaller id has the same text; a null text equals an empty one.

    The first of each text is looked up by its id, so that a text with very many copies
    weighs on no single task. A document without an id neither repeats another nor is
    repeated. ``result`` replaces a column of that name.
    """
    docs = docs.drop(result)
    digest, known = free_name(docs, "digest"), free_name(docs, "known")
    marked = docs.withColumn(digest, F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)))
    first = marked.groupBy(digest).agg(F.min(id).alias(id)).withColumn(known, F.lit(True))
    found = F.col(id).isNotNull() & F.col(known).isNull()
    return marked.join(first, [id, digest], "left").select(*docs.columns, found.alias(result))


def filter_interactions(docs: DataFrame, filters: dict[str, Column], part: str, labels: list[str]) -> DataFrame:
    """The steps of :func:`audit_steps` for documents and the conditions under which they fail.

    ``filters`` names up to five boolean columns by a letter each; null counts as passed.
    ``part`` divides the documents, null counts as an empty name. ``labels`` are boolean
    columns; null counts as false. Without documents there are no rows.
    """
    if not 0 < len(filters) <= MOST_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(f"one to {MOST_FILTERS} filters, each named by one letter")
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    known = (F.coalesce(F.col(x), F.lit(False)).alias(x) for x in labels)
    docs = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"), *known)
    return audit_steps(survivors(docs, len(filters), labels), "".join(filters), labels)
