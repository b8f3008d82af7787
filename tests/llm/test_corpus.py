"""Corpus operators against brute force, on small made-up documents with odd rows among them."""

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrastat.llm import jobs
from terrastat.llm.bpe import token_count
from terrastat.llm.components import components
from terrastat.llm.contamination import find_passages, without_passages
from terrastat.llm.lattice import Lattice, load_pieces
from terrastat.llm.likelihood import SMOOTHING, TURNS, score_documents
from terrastat.llm.mixture import copies, mixed, source_targets
from terrastat.llm.neardup import near_duplicates, without_near_duplicates
from terrastat.llm.passages import without_repeated_passages
from terrastat.llm.privacy import PATTERNS, with_personal_data
from terrastat.llm.quality import FEATURES, learned, repeated_words, statistics, with_quality
from terrastat.llm.shards import permuted, sharded
from terrastat.llm.trees import fit
from terrastat.llm.urls import listed_intervals, validity_intervals, with_url_verdicts

ODD = [None, "", " \n\t ", "one", "ONE", "a b", "é 😀 ß", "x" * 200_000, "word " * 30_000]


def words(seed, n, kinds=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def table(spark, texts, **more):
    """Documents with an id, a source and columns whose names operators might use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, mark string")


@pytest.fixture(scope="module")
def docs(spark):
    texts = list(ODD)
    for group in range(12):
        base = words(group, 60 + 20 * group)
        for copy in range(6):
            changed, rng = list(base), random.Random(group * 10 + copy)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = f"new{rng.random()}"
            texts.append(" ".join(changed))
        texts.append(" ".join(base))
    return table(spark, texts)


def empty(docs):
    return docs.where("false")


def shingles(text, k):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + k]) for i in range(max(1, len(tokens) - k + 1))} if tokens else set()


@pytest.mark.parametrize("k, percent", [(3, 85), (5, 80)])
def test_near_duplicates_are_those_of_all_pairs(docs, k, percent):
    sets = {r.doc_id: shingles(r.text, k) for r in docs.collect()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, k, percent).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates(empty(docs), k, percent).count() == 0


def test_removal_keeps_one_of_each_group_and_rows_without_id(docs):
    twice = docs.unionByName(docs.where("doc_id in (3, 20)")).unionByName(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    kept = {r.doc_id for r in near_duplicates(docs).where("kept").collect()}
    left = without_near_duplicates(twice)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted(kept)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150), (200, 150)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 150, 150: 150}


def test_lattice_adds_up_all_segmentations():
    lattice = Lattice([b" a", b"ab", b" ab", b"b", b"a", b"bb", b" "])
    chance = dict(zip(lattice.pieces, np.exp(lattice.log)))

    def paths(word):
        if not word:
            return [((), 1.0)]
        return [((word[:i], *rest), chance[word[:i]] * p) for i in range(1, len(word) + 1) if word[:i] in chance for rest, p in paths(word[i:])]

    some = [b"abba", b"a", b"abab" * 2, b"xyz", b"bb"]
    whole = [sum(p for _, p in paths(b" " + w)) for w in some]
    assert np.allclose(np.exp(lattice.log_likelihoods(some)), whole)
    used = Counter()
    for times, (word, total) in enumerate(zip(some, whole)):
        for pieces, p in paths(b" " + word):
            for piece in pieces:
                used[piece] += times * p / total
    assert np.allclose(lattice.usage(some, np.arange(len(some))), [used[p] for p in lattice.pieces])


def test_document_scores(spark, docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    marked = docs.withColumn("held_out", F.col("doc_id") % 5 == 0)
    rows, counts, ends = marked.collect(), Counter(), 0
    split = lambda t: (t or "").encode().lower().split()
    for r in rows:
        if not r.held_out:
            counts.update(split(r.text))
            ends += 1
    total, kinds = sum(counts.values()) + ends, len(counts) + 1
    base = lambda c: math.log10((c + 0.1) / (total + 0.1 * (kinds + 1)))
    scored = {r.doc_id: r for r in score_documents(marked, vocabulary).collect()}
    lattice = Lattice(load_pieces(vocabulary))
    for _ in range(TURNS):
        lattice = Lattice(lattice.pieces, lattice.usage(list(counts), np.array(list(counts.values()))) + SMOOTHING)
    ending = (ends + SMOOTHING) / (total + 2 * SMOOTHING)
    for r in rows:
        own, got = split(r.text), scored[r.doc_id]
        assert (got.held_out, got.n_tokens, got.train_tokens) == (r.held_out, len(own) + 1, total)
        assert got.n_known == sum(counts[w] > 0 for w in own) + 1
        assert math.isclose(got.base_score, sum(base(counts[w]) for w in own) + base(ends), rel_tol=1e-9)
        assert -math.inf < got.mixed_score < 0
        whole = lattice.log_likelihoods(own).sum() + len(own) * math.log(1 - ending) + math.log(ending)
        assert math.isclose(got.score, whole / math.log(10), rel_tol=1e-6)
    assert score_documents(marked.where("false"), vocabulary).count() == 0
    assert all(r.score < 0 for r in score_documents(marked.where("held_out"), vocabulary).collect())  # nothing to learn from


def test_passages_of_the_benchmark(spark, docs):
    held = [" ".join(words(3, 60 + 60)[20:35]), "One", None, "", "é 😀", " ".join(words(999, 12))]
    items = spark.createDataFrame([(i, t) for i, t in enumerate(held)], "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    def expected(text):
        own, hit, found = split(text), set(), set()
        for i, item in enumerate(held):
            theirs = split(item)
            size = min(10, len(theirs))
            windows = {tuple(theirs[j : j + size]) for j in range(len(theirs) - size + 1)} if size else set()
            for j in range(len(own) - size + 1):
                if tuple(own[j : j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add(str(i))
        return len(own), sorted(hit), sorted(found)

    for limit in (5_000_000, 2):  # in one block, in several
        for r in find_passages(docs, items, block_words=limit).collect():
            assert (r.found.n_words, r.found.hits, r.found["items"]) == expected(r.text)
    spans = without_passages(docs, items, remove="spans")
    assert find_passages(spans.where("doc_id > 8"), items.where("item_id = 0")).where("size(found.hits) > 0").count() == 0
    assert {r.doc_id for r in without_passages(docs, items).collect()} == {r.doc_id for r in docs.collect() if not expected(r.text)[1]}
    assert without_passages(docs, items.where("false")).count() == docs.count()


def test_token_counts_are_the_tokenizers(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    more = ["a<|endoftext|>b <|endoftext|>", "don't  we'll\n\n x\t\ty ", "\x1c\x1d\x85\xa0 　x  ", "Ünïcode ١٢٣ ½ 你好 日本語", "\x00\x01"]
    more += ["".join(chr(rng.choice((rng.randrange(32, 127), rng.randrange(32, 0x3000), rng.randrange(0x1F300, 0x1F700)))) for _ in range(80)) for _ in range(100)]
    texts = table(spark, [*more, *(r.text for r in docs.collect())])
    held = Tokenizer.from_file(path)
    for r in texts.withColumn("n", token_count(spark, F.col("text"), path)).collect():
        assert r.n == len(held.encode(r.text or "", add_special_tokens=False).ids), r.text[:50]


def test_targets_fill_up_by_weight(spark):
    sizes = {"a": 100, "b": 10, "c": 1000, None: 50, "d": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    order = ["a", "b", "c", "d", None]
    weight = dict(zip(order, itertools.cycle((1.0, 2.0, 3.0))))
    target, open_, left = {}, set(order), float(sum(sizes.values()))
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 3 * sizes[s]}
        for s in full or open_:
            target[s] = 3.0 * sizes[s] if full else weight[s] * level
            left -= target[s]
        open_ -= full or open_
    assert {r.source: pytest.approx(r.target) for r in source_targets(rows).collect()} == target


def test_mix_comes_near_its_targets(docs):
    sized = docs.withColumn("size", F.length("text").cast("long")).withColumn("preference", F.rand(3))
    plan = copies(sized).collect()
    by = defaultdict(list)
    for r in plan:
        by[r.source].append(r)
    for rows in by.values():
        assert abs(sum(r.copies * r["size"] for r in rows) - rows[0].target) <= max(r["size"] for r in rows)
        assert max(r.copies for r in rows) <= 3
    first, again = (sorted(r.doc_id for r in mixed(docs).collect()) for _ in range(2))
    assert first == again and mixed(docs).columns == docs.columns
    assert mixed(empty(docs)).count() == 0


def test_mix_prefers_by_inclusion(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"),
                                      F.lit(1).alias("size"), (F.col("id") % 4 / 3.0).alias("preference"))
    taken = copies(rows, weights=(1.0, 3.0)).where("source = 'a'").groupBy("preference").agg(F.avg("copies")).collect()
    taken = dict(taken)
    assert taken[0.0] < 0.4 < 0.6 < taken[2 / 3]


def test_quality_counts(docs, spark):
    def plain(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        times = Counter(runs)
        hit = {i + j for i, r in enumerate(runs) if times[r] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)

    for text in [*ODD, "a b c a b c", "x #|\nx #|\n\n y z\n", "a a a a", "p q r s p q r"]:
        assert statistics(text)[:5] == plain(text or ""), (text or "")[:30]
    assert repeated_words([]) == (0, 0)
    trees = fit(np.zeros((0, len(FEATURES))), np.zeros(0), tuple(FEATURES.values()))
    judged = with_quality(docs, trees, -np.inf, result="mark").select("doc_id", "mark.*").collect()
    assert all(r.kept == (not r.base_failed) for r in judged)


def test_quality_is_learned_from_every_labelled_document(spark):
    """Made-up texts: bad ones have more digits."""
    bad = lambda i: F.pmod(F.xxhash64(i), F.lit(10)) == 0
    word = F.when(bad("id"), F.concat(F.lit("9"), F.col("id") % 7)).otherwise(F.concat(F.lit("w"), F.col("id") % 7))
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.repeat(F.concat(word, F.lit(" ")), 4).alias("text"), (~bad("id")).cast("int").alias("quality"))
    labelled = rows.select("doc_id", "quality")
    trees, least = learned(rows.select("doc_id", "text"), labelled)
    share = labelled.agg(F.avg("quality")).first()[0]
    assert trees.start == pytest.approx(np.log(share / (1 - share)), abs=1e-9)
    scores = {text: float(trees.score(np.array([statistics(text)[5]]))[0]) for text in ("w1 " * 4, "91 " * 4)}
    assert scores["91 " * 4] < scores["w1 " * 4] and scores["w1 " * 4] >= least
    assert learned(rows.select("doc_id", "text").limit(0), labelled)[1] == -np.inf


def test_trees_learn_and_keep_to_their_directions():
    rng = np.random.default_rng(5)
    rows = rng.random((6000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) > 0.6).astype(int)
    trees = fit(rows[:3000], labels[:3000], (1, 0, -1))
    assert ((trees.score(rows[3000:]) > 0) == labels[3000:]).mean() > 0.95
    for feature, way in ((0, 1), (2, -1)):
        moved = np.repeat(rows[:200, None], 20, axis=1)
        moved[:, :, feature] = np.linspace(0, 1, 20)
        scores = trees.score(moved.reshape(-1, 3)).reshape(200, 20)
        assert (np.diff(scores, axis=1) * way >= -1e-12).all()


@pytest.mark.parametrize("rows", [0, 1, 2, 7, 1000])
def test_permutation_reaches_every_number_once(rows):
    assert sorted(permuted(np.arange(rows), rows, seed=3)) == list(range(rows))


def test_shards_are_even_and_gapless(docs):
    placed = sharded(docs.unionByName(docs.where("doc_id < 9")), 8, ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharded(empty(docs), 8, ["doc_id"]).count() == 0


# Made-up addresses and numbers: none belongs to a person.
PRIVATE = [
    "a@b.cc_d@e.ff..g@h.i x@y a@b.c@d.e.f", "1.2.3.4.5.6.7.8 300.1.2.3.4 0001.2.3.255", "4111 1111-1111 1111 4111111111111111 4111  1111",
    "+1 (650) 253-0000- +33 1 23 45 67 89. +1", "é😀 x@y.z\x01@a.b.c 😀", "1" * 5000 + " " + "1 " * 300, "a@b" + ".c" * 20_000,
]


def test_personal_data_in_order(spark, docs):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, found):
        digits = [int(d) for d in re.sub("[^0-9]", "", found)]
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")), "phone": 8 <= len(digits) <= 15}[kind]

    for r in with_personal_data(table(spark, PRIVATE).unionByName(docs)).collect():
        found = [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in plain and (s.digits or 16) >= 16]
        assert found == [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, r.text or "") if right(k, m[0])]
    assert list(PATTERNS)[:4] == list(plain)


def test_context_and_checksums_add_spans(spark):
    # Made-up sentences around published test numbers.
    texts = ["my card is 378282246310005", "part 378282246310005 of", "IBAN DE89 3704 0044 0532 0130 00 AND MORE", "DE88 3704 0044 0532 0130 00"]
    found = [[(s.kind, r.text[s.start : s.end]) for s in r.personal_data] for r in with_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert found == [[("card", "378282246310005")], [], [("iban", "DE89 3704 0044 0532 0130 00")], []]


def test_later_passages_go(spark):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    a, b, c = run("a", 30), run("b", 30), run("c", 60)
    texts = [f"{a}\n\n{b}\nshort\nend", f"x\n{a}\n\n{b}\nother", "short\nend", f"{c}\n{c}\nz", None, "", f"q\n {c} \n", f"{run('d', 24)}\nk", f"{run('d', 24)}\nm"]
    left = [r.text for r in without_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], "x\nother", "short\nend", f"{c}\nz", None, "", "q\n", texts[7], texts[8]]


def test_texts_without_id_come_last(spark):
    shared, other = ("\n".join(" ".join(words(10 * k + i, 30)) for i in range(2)) for k in range(2))
    rows = [(None, f"{shared}\nnone"), (2, f"{shared}\ntwo"), (1, f"{shared}\none"), (None, f"{other}\na"), (None, f"{other}\nb")]
    left = {r.text for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left in ({f"{shared}\none", "two", "none", f"{other}\na", "b"}, {f"{shared}\none", "two", "none", "a", f"{other}\nb"})


def test_passages_match_whatever_blanks_surround_their_lines(spark):
    lines = [" ".join(words(i, 30)) for i in range(2)]
    texts = ["\n".join([*lines, "end"]), "\r\n".join(["own", *lines, "other"]), "\n".join(f"\t\x0b{line} \x0c" for line in lines) + "\nlast"]
    left = [r.text for r in without_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], "own\r\nother", "last"]


def test_runs_of_fifty_words_never_stay_twice(spark):
    rng = random.Random(4)
    lines = [" ".join(words(1000 + i, rng.randrange(1, 40))) for i in range(60)]
    texts = []
    for i in range(80):
        start = rng.randrange(50)
        texts.append("\n".join([f"own {i}", *lines[start : start + rng.randrange(1, 12)], f"end {i}"]))
    left = without_repeated_passages(table(spark, [*texts, *ODD])).orderBy("doc_id").collect()
    seen = set()
    for r in left[: len(texts)]:
        own = r.text.split("\n")
        runs = {tuple(own[i:j]) for i in range(len(own)) for j in range(i + 1, len(own) + 1) if len(" ".join(own[i:j]).split()) >= 50}
        assert not runs & seen
        seen |= runs
    assert {line for t in texts for line in t.split("\n")} == {line for r in left[: len(texts)] for line in r.text.split("\n")}


def test_every_line_of_a_repeated_run_goes(spark):
    rng = random.Random(9)
    lines = [" ".join(words(2000 + i, rng.choice([3, 12, 20, 30]))) for i in range(12)]
    texts = [[lines[(i * step) % 12] for i in range(start, start + rng.randrange(1, 6))] for start in range(12) for step in (1, 1, 1, 5, 5, 7)]
    rng.shuffle(texts)
    left = without_repeated_passages(table(spark, ["\n".join(t) for t in texts])).orderBy("doc_id").collect()
    seen = {25: set(), 50: set()}
    for own, got in zip(texts, left):
        gone = {}
        for least, runs in seen.items():
            long = [(i, j) for i in range(len(own)) for j in range(i + 1, len(own) + 1) if len(" ".join(own[i:j]).split()) >= least]
            gone[least] = {k for i, j in long if tuple(own[i:j]) in runs for k in range(i, j)}
            runs |= {tuple(own[i:j]) for i, j in long}
        stay = set(got.text.split("\n"))
        assert not {own[k] for k in gone[50]} & stay
        assert {line for k, line in enumerate(own) if k not in gone[25]} <= stay


def test_url_lists_as_they_were(spark):
    entries = spark.createDataFrame(
        [("bad.example", "block", "2023-02-01"), ("bad.example", "withdraw", "2023-03-01"), ("bad.example", "block", "2023-05-01"),
         ("www.bad.example/ok", "allow", "2023-01-01"), ("Tie.example", "allow", "2023-01-01"), ("tie.example", "block", "2023-01-01"),
         (None, "block", "2023-01-01"), ("odd.example", "what", "2023-01-01")], "name string, action string, since string",
    ).withColumn("since", F.col("since").cast("timestamp"))
    asked = [
        ("http://www.bad.example/x?y", "2023-01-31", False), ("http://www.bad.example/x?y", "2023-02-01", True), ("HTTPS://u@BAD.example:80", "2023-02-15", True),
        ("http://bad.example/", "2023-03-01", False), ("http://bad.example/", "2023-06-01", True), ("http://www.bad.example/ok#a", "2023-06-01", False),
        ("http://notbad.example/", "2023-06-01", False), ("http://tie.example", "2023-06-01", True), ("http://odd.example", "2023-06-01", False),
        (None, "2023-06-01", False), ("http://bad.example/", None, False), ("no url", "2023-06-01", False), ("http://" + "a." * 5000, "2023-06-01", False),
    ]
    captures = spark.createDataFrame([(*a, i) for i, a in enumerate(asked * 2)], "url string, fetched_at string, expected boolean, best int")
    captures = captures.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    rows = with_url_verdicts(captures, validity_intervals(entries)).collect()
    assert len(rows) == 2 * len(asked) and all(r.blocked == r.expected for r in rows)


def test_fetches_are_judged_by_the_lists_of_their_time(spark, odd_dir):
    def parts(url):
        host, _, path = re.sub(r"[?#].*", "", url.lower()).partition("/")
        return host.partition(":")[0].removesuffix("."), [step for step in path.split("/") if step]

    entries = spark.read.parquet(f"{odd_dir}/url_lists.parquet").collect()
    fetches = spark.read.parquet(f"{odd_dir}/page_fetches.parquet")
    extra = [(-1, f"http://{entries[0].entry}./a//b/?c", entries[0].listed_from), (-2, "http://" + "/a" * 50_000, entries[0].listed_from)]
    fetches = fetches.unionByName(spark.createDataFrame(extra, fetches.schema))
    lists = spark.read.parquet(f"{odd_dir}/url_lists.parquet")
    found = with_url_verdicts(fetches, listed_intervals(lists)).collect()
    assert len(found) == fetches.count()
    for r in found:
        best = None
        if r.url is not None and r.fetched_at is not None:
            host, steps = parts(r.url.partition("://")[2])
            for e in entries:
                site, below = parts(e.entry)
                covers = steps[: len(below)] == below and (host == site or (not below and host.endswith("." + site)))
                if covers and e.listed_from <= r.fetched_at and (e.listed_until is None or r.fetched_at < e.listed_until):
                    name = "/".join([site, *below])
                    best = max(best or (0,), (len(name), name, e.list_name))
        assert (r.blocked, r.entry, r.list_name) == ((True, *best[1:]) if best else (False, None, None))
    assert 0 < sum(r.blocked for r in found) < len(found)
    assert not with_url_verdicts(fetches, listed_intervals(lists.where("false"))).where("blocked").count()


@pytest.mark.parametrize("job", [
    jobs.lattice_likelihood, jobs.benchmark_overlap, jobs.token_counts, jobs.near_duplicate_groups, jobs.mixture_plan,
    jobs.quality_verdicts, jobs.shard_places, jobs.personal_data, jobs.passage_deduplication,
])
def test_jobs_have_a_row_for_each_document(spark, odd_dir, job):
    assert job(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()


def test_pipeline_runs_all_stages(spark, sf_small):
    import corpus_pipeline

    assert {"shard", "slot", "text"} <= set(corpus_pipeline.run(spark, sf_small).columns)
