"""Fill-in-the-middle: texts rearranged so that a model learns to fill gaps.

A text is cut into prefix, middle and suffix at the ends of words. The cuts are found
without splitting the text: its UTF-8 bytes are read eight at a time as one number,
arithmetic marks the bytes that end a unit, the marks of each number are counted, and
a running total leads to the number that holds the wanted end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "form string, output string, n_units long, prefix_chars long, middle_chars long"

_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)
_ONES = np.uint64(0x0101010101010101)
_BYTE = np.uint64(8)
#: Numbers of eight bytes that are marked at once.
_STRETCH = 2**17


def _blanks(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is a space or one of the five ASCII line and tab characters."""
    low = words & _LOW
    other = (low ^ (_ONES * np.uint64(0x20))) + _LOW
    from_tab, past_return = low + _ONES * np.uint64(0x80 - 0x09), low + _ONES * np.uint64(0x80 - 0x0E)
    return (~other | (from_tab & ~past_return)) & ~words & _HIGH


class UnitEnds:
    """Where the units of a text end: words with the blanks before them, and blanks at the end."""

    def __init__(self, data: bytes):
        words = np.frombuffer(data + b" " * (8 - len(data) % 8), "<u8")
        self.marks = np.empty(len(words), np.uint64)
        for start in range(0, len(words), _STRETCH):
            blank = _blanks(words[start : start + _STRETCH + 1])
            after = np.append(blank[1:], _HIGH)[: min(_STRETCH, len(words) - start)]
            blank = blank[: len(after)]
            self.marks[start : start + _STRETCH] = ~blank & ((blank >> _BYTE) | (after << np.uint64(56))) & _HIGH
        if data:  # the last byte ends a unit, also if it is a blank
            self.marks[(len(data) - 1) // 8] |= np.uint64(0x80 << 8 * ((len(data) - 1) % 8))
        self.ended = np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)

    def __len__(self) -> int:
        return int(self.ended[-1])

    def after(self, units: int) -> int:
        """Number of bytes of the first ``units`` units."""
        if not units:
            return 0
        at = int(np.searchsorted(self.ended, units))
        marks = int(self.marks[at])
        for _ in range(units - 1 - (int(self.ended[at - 1]) if at else 0)):
            marks &= marks - 1
        return 8 * at + ((marks & -marks).bit_length() + 7) // 8


def infilled(text: str | None, draws: tuple[int, int, int, int] | None, rate: int, suffix_first: int) -> tuple:
    """The ``RESULT`` of one text; without ``draws`` it stays as it is."""
    text = text or ""
    data = text.encode()
    ends = UnitEnds(data)
    if not text or draws is None or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", text, len(ends), None, None
    first, last = sorted(ends.after(draw % (len(ends) + 1)) for draw in draws[:2])
    prefix, middle, suffix = data[:first].decode(), data[first:last].decode(), data[last:].decode()
    if draws[3] % 100 < suffix_first:
        form, output = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, output = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return form, "".join(output), len(ends), len(prefix), len(middle)


def with_infilling(docs: DataFrame, id: str = "doc_id", text: str = "text", result: str = "infilling",
                   seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add a struct column with each text as it is trained on, its ``form`` and its lengths.

    ``rate`` percent of the texts are rearranged, of these ``suffix_first`` percent with
    the suffix first (``spm``), the others with the prefix first (``psm``). The rest is
    ``plain``, as are empty texts and those that contain a marker. What happens to a
    text follows from ``seed`` and its id alone, so reruns and rows that share an id
    agree. A null text counts as empty; one without an id stays plain. Lengths are in
    characters, ``n_units`` in words. ``result`` replaces a column of that name.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id).cast("string")), 256)
    draws = F.when(digest.isNotNull(), F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))))

    @F.pandas_udf(RESULT)
    def fill(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = [infilled(t, None if d is None else tuple(map(int, d)), rate, suffix_first) for t, d in zip(texts, draws)]
        return pd.DataFrame(rows, columns=["form", "output", "n_units", "prefix_chars", "middle_chars"]).astype(
            {"prefix_chars": "Int64", "middle_chars": "Int64"}
        )

    return docs.withColumn(result, fill(F.col(text).cast("string"), draws))


def restored(form: Column, output: Column) -> Column:
    """The text from which :func:`with_infilling` made ``output``."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
