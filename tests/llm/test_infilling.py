"""Fill-in-the-middle texts against a cut by regular expression, on made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from terrastat.llm import infilling, jobs
from terrastat.llm.infilling import UnitEnds, restored, with_infilling

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("stretch", [1, 2, 2**17])
def test_units_end_where_the_pattern_says(monkeypatch, stretch):
    monkeypatch.setattr(infilling, "_STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(2000):
        text = "".join(rng.choice(" \t\n\r\x0b\x0c\x08\x0e\x1f!ab\x00\x7f\xa0é😀ß\x80") for _ in range(rng.randrange(50)))
        ends, at, units = UnitEnds(text.encode()), 0, UNIT.findall(text)
        assert len(ends) == len(units) and ends.after(0) == 0
        for number, unit in enumerate(units, 1):
            at += len(unit.encode())
            assert ends.after(number) == at


def expected(id, text):
    text = text or ""
    units = UNIT.findall(text)
    draws = hashlib.sha256(f"42:{id}".encode()).hexdigest()
    first, last, rate, kind = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if id is None or not text or re.search("<[PSM]>", text) or rate % 100 >= 50:
        return "plain", text, len(units), None, None
    a, b = sorted((first % (len(units) + 1), last % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if kind % 100 < 80:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), len(prefix), len(middle)
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), len(prefix), len(middle)


def test_texts_are_rearranged_and_restored(spark):
    some = [None, "", " ", "\n\n", "one", "a <P> marker", "é 😀\tß  ", "<", "<S", "P> x", "word " * 50_000, " lead and trail \r\n"]
    rows = [(i, some[i % len(some)], 1) for i in range(600)] + [(None, "no id", 2), (5, "a <P> marker", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infilling int")
    out = with_infilling(docs)
    assert out.columns == docs.columns
    out = out.withColumn("again", restored(F.col("infilling.form"), F.col("infilling.output"))).collect()
    assert len(out) == len(rows)
    assert {r.infilling.form for r in out} == {"plain", "spm", "psm"}
    for r in out:
        assert tuple(r.infilling) == expected(r.doc_id, r.text)
        assert r.again == (r.text or "")
    assert with_infilling(docs.where("false")).count() == 0


def test_job_digests(spark, odd_dir):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    found = jobs.infilling(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        form, output, units, prefix, middle = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, units, form, prefix, middle, digest(output), digest(texts[r.doc_id] or ""))
