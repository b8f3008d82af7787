"""Delete passages that repeat earlier ones, found by winnowing over line hashes.

From each line on, the lines that hold ``PASSAGE`` words have one hash. In every
window of ``WINDOW`` words the smallest of them is selected as a fingerprint, so two
texts that share whole lines of ``PASSAGE + WINDOW`` words in a row share a
fingerprint. It is joined with its first occurrence, the match is extended line by
line both ways, and the later run goes. Around the ends of a match, texts are also
compared with the other later occurrences, which may share more with them than the
first one does. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.tables import bounded_side, free_name, kept, small_side

PASSAGE = 25
WINDOW = 25
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def _lines(text: Column) -> Column:
    """Hash, words and place of the lines with a word."""
    each = F.transform(
        F.split(text, "\n", -1),
        lambda line, i: F.struct(
            F.xxhash64(F.trim(line, F.lit(BLANKS))).alias("code"), F.regexp_count(line, F.lit(WORD)).alias("words"), i.alias("place")
        ),
    )
    return F.filter(each, lambda line: line["words"] > 0)


def fingerprints(texts: DataFrame, passage: int = PASSAGE, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``mark``, ``number`` (of the line) and ``print`` of the selected line hashes."""
    lines = texts.select("doc_id", "mark", F.posexplode("lines").alias("number", "line"))
    lines = lines.select("doc_id", "mark", "number", "line.code", "line.words")
    text = Window.partitionBy("doc_id", "mark")
    lines = lines.withColumn("upto", F.sum("words").over(text.orderBy("number")))
    lines = lines.withColumn("before", F.col("upto") - F.col("words"))
    ahead = lambda words: text.orderBy("before").rangeBetween(0, words - 1)
    held = F.sum("words").over(ahead(passage)) >= passage
    lines = lines.withColumn("print", F.when(held, F.xxhash64(F.collect_list("code").over(ahead(passage)))))
    found = F.when(F.col("print").isNotNull(), F.struct("print", "number"))
    least = lines.select("doc_id", "mark", F.min(found).over(ahead(window)).alias("least"))
    return least.where("least is not null").select("doc_id", "mark", "least.*").distinct()


def _equal_ahead(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common from their start on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.when(F.size(same) == 0, 0).otherwise(F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)))


def _branches(passage: int, window: int) -> Column:
    """Runs from line ``at`` to the lines just outside its match, as ``branch`` (a hash) and ``place``.

    Lines further away than a run of ``passage + window`` words can reach are left
    out: they have fingerprints of their own.
    """
    at, none = F.col("at"), F.array().cast("array<int>")
    lines = lambda start, end: F.when(start <= end, F.sequence(start, end)).otherwise(none)
    words = lambda start, end: F.aggregate(F.slice("words", start + 1, end - start), F.lit(0).cast("long"), lambda a, b: a + b)
    before = lines(F.greatest(at - window, F.lit(0)), at - F.col("behind") - 1)
    before = F.filter(before, lambda i: words(i, at) < window)
    after = lines(at + F.col("ahead"), F.least(at + passage + window, F.size("codes") - 1))
    after = F.filter(after, lambda i: words(at + 1, i) < passage + window)
    run = lambda i: F.slice("codes", F.least(i, at) + 1, F.abs(i - at) + 1)
    return F.transform(F.concat(before, after), lambda i: F.struct(
        F.xxhash64("from_id", "from_mark", at - F.col("shift"), i - at, run(i)).alias("branch"), F.get("places", i).alias("place")))


def repeated_runs(texts: DataFrame, passage: int = PASSAGE, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``mark`` and ``runs``, the first and last places of lines that repeat an earlier run."""
    prints = kept(fingerprints(texts, passage, window))
    where = F.struct("doc_id", "mark", "number")
    first = prints.groupBy("print").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    later = prints.join(first.select("print", "first"), "print").where(where > F.col("first"))
    pairs = later.groupBy("doc_id", "mark", F.col("first.doc_id").alias("from_id"), F.col("first.mark").alias("from_mark"),
                          (F.col("number") - F.col("first.number")).alias("shift")).agg(F.collect_set("number").alias("numbers"))
    codes = F.transform("lines", lambda line: line["code"])
    own = texts.select("doc_id", "mark", codes.alias("codes"), F.transform("lines", lambda line: line["place"]).alias("places"),
                       F.transform("lines", lambda line: line["words"].cast("long")).alias("words"))
    source = texts.select(F.col("doc_id").alias("from_id"), F.col("mark").alias("from_mark"), codes.alias("from_codes"))
    matched = pairs.join(own, ["doc_id", "mark"]).join(source, ["from_id", "from_mark"]).withColumn("at", F.explode("numbers"))

    at, origin = F.col("at"), F.col("at") - F.col("shift")
    rest = lambda codes, start: F.slice(codes, start + 1, F.size(codes))
    back = lambda codes, end: F.reverse(F.slice(codes, F.lit(1), end))
    matched = matched.withColumns({"ahead": _equal_ahead(rest(F.col("codes"), at), rest(F.col("from_codes"), origin)),
                                   "behind": _equal_ahead(back(F.col("codes"), at), back(F.col("from_codes"), origin))})
    span = lambda first, last: F.struct(first.alias("first"), last.alias("last"))
    run = span(F.get("places", at - F.col("behind")), F.get("places", at + F.col("ahead") - 1))
    matched = kept(matched.where("ahead > 0").select(
        "doc_id", "mark", F.col("at").alias("number"), F.get("places", at).alias("start"), run.alias("run"), _branches(passage, window).alias("branches")))

    # Where a text leaves the first occurrence, it may still go on like another one.
    left = matched.select("doc_id", "mark", "number", "start", F.inline("branches"))
    held = left.groupBy("branch").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    again = left.join(small_side(kept(held.select("branch", "first"))), "branch").where(where > F.col("first"))
    more = again.select("doc_id", "mark", span(F.least("start", "place"), F.greatest("start", "place")).alias("run"))
    return matched.select("doc_id", "mark", "run").union(more).groupBy("doc_id", "mark").agg(F.collect_set("run").alias("runs"))


def without_repeated_passages(docs: DataFrame, text: str = "text", passage: int = PASSAGE, window: int = WINDOW) -> DataFrame:
    """``docs`` without the lines that repeat an earlier passage, and with ``n_lines`` and ``n_removed``.

    Earlier means a smaller ``doc_id``, or an earlier line of the same text. Texts
    without an id come after all others, in an order set by their hashes. Every
    run of whole lines with ``passage + window`` words or more that occurs again
    is deleted there; runs of fewer than ``passage`` words stay. Lines are compared
    without blanks around them; blank lines inside a deleted run go with it.

    A null text stays null and has no lines. An empty text has one. Repeated rows
    count as one text and keep the same lines. Columns named as the two new ones
    are replaced.
    """
    mark, runs, whole = free_name(docs, "mark"), free_name(docs, "runs"), F.col(text).cast("string")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"))  # no id sorts last and joins itself
    texts = docs.where(whole.isNotNull()).select(place.alias("doc_id"), F.xxhash64(whole).alias("mark"), _lines(whole).alias("lines"))
    texts = kept(texts.dropDuplicates(["doc_id", "mark"]))
    found = bounded_side(kept(repeated_runs(texts, passage, window)))
    found = found.select(F.col("doc_id.id").alias(free_name(docs, "found_id")), F.col("mark").alias(mark), F.col("runs").alias(runs))
    same = docs["doc_id"].eqNullSafe(found[found.columns[0]]) & (F.xxhash64(whole) == found[mark])
    out = docs.join(found, same, "left")
    lines = F.split(whole, "\n", -1)
    left = F.filter(lines, lambda _, i: ~F.exists(F.col(runs), lambda r: i.between(r["first"], r["last"])))
    count = lambda lines: F.coalesce(F.size(lines), F.lit(0))
    cut = F.when(F.col(runs).isNull(), lines).otherwise(left)
    out = out.withColumns({"n_lines": F.when(whole.isNull(), 0).otherwise(count(lines)),
                           "n_removed": F.when(F.col(runs).isNull(), 0).otherwise(count(lines) - count(left)),
                           text: F.when(F.col(runs).isNull(), whole).otherwise(F.array_join(cut, "\n"))})
    return out.drop(*found.columns)
