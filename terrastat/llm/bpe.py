"""Token counts by byte-pair merging, without making tokens.

The adjacent pairs of a word wait in a heap by merge rank; symbols form a linked
list. Popping the lowest rank and linking past the merged symbol, until no
known pair is left, costs n log n; the count is the initial symbols less the
merges.
"""

from __future__ import annotations

import heapq
import json

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Words before the byte-pair step: contractions, letters, numbers, other characters, blanks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose counts a Python worker remembers at once.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def load_merges(path: str) -> tuple[dict[tuple[str, str], tuple[int, str]], list[str]]:
    """Merge ranks of a byte-level vocabulary file, and its special strings."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    return {(a, b): (rank, a + b) for rank, (a, b) in enumerate(merges)}, [t["content"] for t in spec["added_tokens"]]


def merged_length(symbols: list[str], merges: dict[tuple[str, str], tuple[int, str]]) -> int:
    """Symbols left after all merges, lowest rank first and leftmost among equals."""
    n = count = len(symbols)
    symbols, after, before = list(symbols), list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(m[0], i, m[1]) for i in range(n - 1) if (m := merges.get((symbols[i], symbols[i + 1])))]
    heapq.heapify(heap)
    while heap:
        rank, i, whole = heapq.heappop(heap)
        j = after[i]
        if j >= n or merges.get((symbols[i], symbols[j])) != (rank, whole):
            continue  # one of the pair has been merged meanwhile
        symbols[i], symbols[j] = whole, None
        after[i] = k = after[j]
        count -= 1
        if k < n:
            before[k] = i
            if m := merges.get((whole, symbols[k])):
                heapq.heappush(heap, (m[0], i, m[1]))
        if (h := before[i]) >= 0 and (m := merges.get((symbols[h], whole))):
            heapq.heappush(heap, (m[0], h, m[1]))
    return count


class _Lengths(dict):
    """Token count by word, worked out at first sight."""

    def __init__(self, merges):
        self.merges, self.letters = merges, byte_letters()

    def __missing__(self, word: str) -> int:
        count = merged_length([self.letters[b] for b in word.encode()], self.merges)
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count


class TokenCounter:
    """Counts the tokens of a text; each special string inside it is one token."""

    def __init__(self, merges, special: list[str]):
        self.lengths, self.words = _Lengths(merges), regex.compile(WORDS)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def __call__(self, text: str | None) -> int:
        parts = self.special.split(text or "")
        return len(parts) - 1 + sum(sum(map(self.lengths.__getitem__, self.words.findall(p))) for p in parts)


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Column with the tokens of each whole text; null and empty texts have none.

    ``vocabulary`` is a byte-level BPE file in the JSON form of the tokenizers
    library. Only the driver reads it; executors get its merges, whose number
    the file fixes.
    """
    held = spark.sparkContext.broadcast(TokenCounter(*load_merges(vocabulary)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([held.value(t) for t in texts], dtype="int64")

    return count(text.cast("string"))
