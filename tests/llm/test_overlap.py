"""The overlap join against all pairs, on made-up documents."""

import itertools
import random

import numpy as np
import pytest

from terrastat.llm import jobs, overlap
from terrastat.llm.overlap import Bands, overlapping

ODD = [None, "", " \n\t ", "one", "ONE", "a b c", "é 😀 ß", "x" * 200_000, "word " * 30_000]


def varied(seed, copies, length, most):
    """A text of numbered words and copies of it with up to ``most`` words changed."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(400)}" for _ in range(length)]
    for copy in range(copies):
        text = list(base)
        for _ in range(copy * most // copies):
            text[rng.randrange(length)] = f"new{rng.random()}"
        yield " ".join(text)


def phrases(text, k):
    tokens = (text or "").encode().lower().split()
    return frozenset(tuple(tokens[i : i + k]) for i in range(max(1, len(tokens) - k + 1))) if tokens else frozenset()


def by_all_pairs(rows, k, percent):
    sets = {i: phrases(text, k) for i, text in rows if i is not None}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if group[a] != group[b] and common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [60, 85, 95, 100])
def test_similar_sets_share_a_signature(percent):
    bands, rng = Bands(percent), np.random.default_rng(percent)
    for size in [1, 2, 6, 7, 13, 40, 41, 300, 5000]:
        for _ in range(30):
            codes = np.unique(rng.integers(0, 2**64, 2 * size, dtype=np.uint64))
            rng.shuffle(codes)
            own, new = codes[:size], codes[size:]
            gone = rng.integers(0, size + 1)
            added = rng.integers(0, size + 1)
            while 100 * (size - gone) < percent * (size + added):
                gone, added = gone // 2, added // 2 if gone else added - 1
            other = np.sort(np.concatenate([own[gone:], new[:added]]))
            own = np.sort(own)
            assert gone + added == 0 or np.intersect1d(bands.signatures(own), bands.signatures(other)).size
            for (band, a), (twin, b) in itertools.product(bands.outlines(own), bands.outlines(other)):
                if band == twin:
                    apart = np.bitwise_count(np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)).sum()
                    assert len(a) == len(b) and apart <= gone + added


@pytest.mark.parametrize("k, percent, block", [(4, 85, 2**22), (4, 85, 300), (2, 60, 1000)])
def test_components_are_those_of_all_pairs(spark, monkeypatch, k, percent, block):
    monkeypatch.setattr(overlap, "BLOCK", block)
    texts = list(ODD)
    for seed in range(10):
        texts += varied(seed, 8, 20 + 25 * seed, 2 + 2 * seed)
    texts += varied(99, 60, 200, 16)
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    again = rows[9:12] + [(None, texts[20]), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows + again], "doc_id long, text string, digest int, component string")
    found = overlapping(docs, k, percent).collect()
    assert len(found) == len(rows) + len(again)
    assert {tuple(r) for r in found if r.doc_id is not None} == by_all_pairs(rows, k, percent)
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_without_documents_or_links(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "f g h i j")], "doc_id long, text string")
    assert overlapping(docs.where("false")).count() == 0
    assert {tuple(r) for r in overlapping(docs).collect()} == {(1, 2, 1), (2, 2, 2)}


def test_job_over_documents(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r) for r in jobs.phrase_overlap(spark, odd_dir).collect()} == by_all_pairs(rows, 4, 85)
