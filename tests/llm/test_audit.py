"""The filter audit against filters applied one after the other, on made-up documents."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from terrastat.llm import jobs
from terrastat.llm.audit import filter_interactions, positional_counts, repeats_earlier, survival_words


def test_bits_are_counted_by_position():
    rng = np.random.default_rng(3)
    for size in [0, 1, 2, 3, 4, 5, 17, 1000, 4097]:
        words = rng.integers(0, 2**32, size, dtype=np.uint32)
        assert positional_counts(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]


def test_survival_word_has_the_subsets_without_a_failed_filter():
    for failed, word in enumerate(survival_words(5).tolist()):
        assert [word >> subset & 1 for subset in range(32)] == [int(not failed & subset) for subset in range(32)]


def one_by_one(rows, names):
    """(part, order, step) -> the counts, by applying every order to ``rows`` of (part, failed, good, toxic)."""
    out, by_filter = {}, Counter()
    for order in map("".join, permutations(names)):
        left, gone = rows, []
        for step, name in enumerate(order, 1):
            removed = [r for r in left if name in r[1]]
            left = [r for r in left if name not in r[1]]
            for part in {r[0] for r in rows}:
                here = [r for r in removed if r[0] == part]
                by_filter[part, name] += len(here)
                out[part, order, step] = [
                    sum(r[0] == part for r in left), len(here), sum(r[0] == part and name in r[1] for r in gone),
                    sum(r[0] == part and r[1] == {name} for r in rows), sum(r[2] for r in here), sum(r[3] for r in here),
                ]
            gone = gone + removed
    return {key: (*counts, by_filter[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_every_step_of_every_order(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["x", "y", None, ""]), *(rng.choice([True, False, None]) for _ in range(5))) for _ in range(300)]
    docs = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, good boolean, every boolean")
    found = filter_interactions(docs, {"P": F.col("a"), "Q": F.col("b"), "R": F.col("c")}, "part", ["good"])
    plain = [(r[0] or "", {n for n, fails in zip("PQR", r[1:4]) if fails}, bool(r[4]), False) for r in rows]
    expected = {key: counts[:5] + counts[6:] for key, counts in one_by_one(plain, "PQR").items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected
    assert filter_interactions(docs.where("false"), {"P": F.col("a")}, "part", []).count() == 0


def test_only_later_copies_repeat(spark):
    rows = [(3, "a"), (1, "a"), (2, "b"), (1, "b"), (1, "b"), (None, "a"), (5, None), (4, ""), (None, "alone"), (9, "alone")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, digest int").withColumn("known", F.lit(1))
    found = repeats_earlier(docs)
    assert found.columns == [*docs.columns, "repeated"]
    assert {(r.doc_id, r.text) for r in found.where("repeated").collect()} == {(3, "a"), (2, "b"), (5, None)}
    assert found.count() == len(rows)


def test_job_over_documents(spark, odd_dir):
    read = lambda name: spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()
    labels, seen, rows = {r.doc_id: r for r in read("labels")}, set(), []
    for r in sorted(read("documents"), key=lambda r: r.doc_id):
        text = r.text or ""
        words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        label = labels.get(r.doc_id)
        rows.append((r.source or "", {n for n in fails if fails[n]}, bool(label and label.quality == 1), bool(label and label.toxic == 1)))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.filter_audit(spark, odd_dir).collect()} == one_by_one(rows, "ABCDE")
