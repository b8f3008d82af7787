"""Benchmark decontamination: find passages of test items in training documents.

The normalised word windows of the benchmark become a hash set that every
executor holds. Each document is scanned once: a rolling code of its word
windows is looked up in the set, and every hit is verified word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.tables import kept

WINDOW = 10
#: Benchmark words that one scan holds in memory; a larger benchmark is scanned in blocks.
BLOCK_WORDS = 5_000_000

FOUND = "n_words long, hits array<int>, items array<string>"

# Lower-cases A-Z and blanks every other ASCII character that is no digit or letter.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def benchmark_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


def _codes(ids: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit code for each run of ``length`` consecutive word numbers."""
    n = len(ids) - length + 1
    code = np.zeros(n, np.uint64)
    for i in range(length):
        code = code * _BASE + ids[i : i + n]
    return code


class NgramSet:
    """Windows of benchmark items by length, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.number: dict[bytes, int] = {}
        owners: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in benchmark_words(text)]
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                owners[length][tuple(words[i : i + length])].add(item)
        self.owners = {length: dict(windows) for length, windows in owners.items()}
        self.codes = {
            length: np.unique([_codes(np.array(w, np.uint64), length)[0] for w in windows])
            for length, windows in self.owners.items()
        }

    def scan(self, words: list[bytes]) -> tuple[list[int], set]:
        """Numbers of the words inside any occurrence of a window, and the items found."""
        get = self.number.get
        ids = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        hit, items = np.zeros(len(words), bool), set()
        for length, codes in self.codes.items():
            if length > len(ids):
                continue
            code = _codes(ids, length)
            near = codes[np.minimum(np.searchsorted(codes, code), len(codes) - 1)]
            for i in np.flatnonzero(near == code).tolist():
                if owners := self.owners[length].get(tuple(ids[i : i + length].tolist())):
                    hit[i : i + length] = True
                    items |= owners
        return np.flatnonzero(hit).tolist(), items


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", result: str = "found",
                  window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a struct column with each document's words, hit word numbers and found items.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than ``window``
    words is one window; an item or document without words matches nothing. An
    item without an id still marks words but is not named. A repeated item
    counts once. ``result`` replaces a column of that name. Hits and
    items come sorted. Benchmarks of over six times ``block_words`` characters are
    scanned block by block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // (block_words * 6) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = docs.sparkSession.sparkContext.broadcast(NgramSet([tuple(r) for r in part], window))

        @F.pandas_udf(FOUND)
        def scan(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for value in texts:
                words = benchmark_words(value)
                hits, found = held.value.scan(words)
                rows.append((len(words), hits, sorted(x for x in found if x is not None)))
            return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

        now = scan(F.col(text).cast("string"))
        if block:
            now = F.struct(
                now["n_words"].alias("n_words"),
                F.array_sort(F.array_union(F.col(result)["hits"], now["hits"])).alias("hits"),
                F.array_sort(F.array_union(F.col(result)["items"], now["items"])).alias("items"),
            )
        docs = docs.withColumn(result, now)
        if blocks > 1:
            docs = kept(docs)
    return docs


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", remove: str = "documents",
                     window: int = WINDOW) -> DataFrame:
    """Documents without benchmark passages, with the columns they came with.

    ``remove="documents"`` drops every document with a hit; ``remove="spans"``
    keeps all documents and cuts each run of hit words out of the text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    mark = reduce(lambda name, _: name + "_", range(len(docs.columns)), "passages_")
    found = find_passages(docs, benchmark, text, mark, window)
    if remove == "documents":
        return found.where(F.size(F.col(mark)["hits"]) == 0).drop(mark)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, h) for t, h in zip(texts, hits)], dtype=object)

    return found.withColumn(text, cut(F.col(text), F.col(mark)["hits"])).drop(mark)


def _cut(text: str | None, hits) -> str | None:
    if text is None or hits is None or not len(hits):
        return text
    data, hit = text.encode(), set(int(h) for h in hits)
    kept_parts, at, start, end = [], 0, None, 0
    for i, word in enumerate(re.finditer(rb"[^ ]+", data.translate(_FOLD))):
        if i in hit:
            start, end = word.start() if start is None else start, word.end()
        elif start is not None:
            kept_parts.append(data[at:start])
            at, start = end, None
    if start is not None:
        kept_parts.append(data[at:start])
        at = end
    return b"".join([*kept_parts, data[at:]]).decode()
