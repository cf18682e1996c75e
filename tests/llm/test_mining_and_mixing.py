"""Runs, hard negatives and source mixing on small rows made up for these tests, compared with plain brute force."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillhouse.llm.hard_negatives import mine_hard_negatives
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.periodic_runs import find_runs, runs_of_texts
from tillhouse.llm.queries import digest_runs


def plain_runs(words):
    """All runs by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                stretch = words[start : start + length]
                if not any(stretch[d:] == stretch[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(rng):
    words, letters = [], rng.choice([1, 2, 3, 40])
    for _ in range(rng.randint(0, 4)):
        block = [str(rng.randint(0, letters)) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 16, 31, 40, 64]))]
        if rng.random() < 0.3:
            block = block * 3 + ["x"]
        words += (block * 7)[: int(len(block) * rng.uniform(0.5, 6))]
    return " ".join(words)


def test_runs_equal_trying_every_period():
    rng = random.Random(5)
    for _ in range(40):
        texts = [repetitive_text(rng) for _ in range(rng.randint(1, 6))]
        runs, kept = runs_of_texts(texts)
        for text, found, rest in zip(texts, runs, kept):
            want = plain_runs(text.split())
            assert [(r["start"], r["length"], r["period"]) for r in found] == want
            dropped = {i for start, length, period in want for i in range(start + period, start + length)}
            assert rest == " ".join(w for i, w in enumerate(text.split()) if i not in dropped)


def test_runs_of_odd_documents(spark):
    texts = [None, "", " \n\t", "no no no no no no", "no no no no no", "ä b \x0b" * 6 + "c", "a b " * 50_000, "same same"]
    rows = [(i, t, "?") for i, t in enumerate(texts)] + [(None, "no " * 7, "?"), (7, "same same", "?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = defaultdict(list)
    for row in find_runs(docs).collect():
        found[row["doc_id"]].append(([tuple(run) for run in row["runs"]], row["collapsed"]))
    assert [found[i] for i in range(3)] == [[([], "")]] * 3
    assert found[3] == [([(0, 6, 1)], "no")] and found[4] == [([], "no no no no no")]
    assert found[5] == [([(0, 6, 1)], "ä b c")] and found[6] == [([(0, 100_000, 2)], "a b")]
    assert found[7] == [([], "same same")] * 2 and found[None] == [([(0, 7, 1)], "no")]
    assert find_runs(docs.limit(0)).count() == 0


def test_the_most_repetitive_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8 + "d e " * 8), (2, "once")], "doc_id long, text string")
    first, second = digest_runs(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 8, 8, 1, 8000)
    assert tuple(second)[1:6] == (0, None, None, None, None) and None not in tuple(second)[6:]


def plain_negatives(rows, is_anchor):
    """Hard negatives by scoring every pair."""
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    usable = [row for row in usable if sum(x * x for x in row[2]) < 2**62]
    found = []
    for anchor, label, v in usable:
        if is_anchor(anchor):
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in usable if i != anchor)
            for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fit = [(-s, i) for s, i, other in ranked if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
                found += [(anchor, positive, rank, i, -minus, s) for rank, (s, i) in enumerate(fit[:10], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = []
    for i in range(700):
        centre = rng.choice(centres)
        rows.append((i, rng.choice([0, 1, 2]), [c + rng.gauss(0, 0.3) for c in centre]))
    # Many equal vectors, zeros, a short and very long ones, missing and infinite numbers.
    rows += [(1000 + i, i % 3, centres[0]) for i in range(300)]
    rows += [(2000, 1, [0.0] * 8), (2010, 0, [1.0, 2.0]), (2020, 2, [2.5e6] * 8), (2021, 2, [4e6] * 8), (2022, 1, [2e6] * 8), (2030, 0, [])]
    rows += [(2040, None, centres[1]), (2050, 1, None), (2060, 1, [math.nan] * 8), (2070, 1, [math.inf] * 8), (2080, 1, [None] * 8)]
    return [*rows, (None, 1, centres[2])]


def test_negatives_equal_scoring_every_pair(spark, vectors, monkeypatch):
    frame = spark.createDataFrame([(*r, "?") for r in vectors], "vec_id long, label int, embedding array<double>, angles string")
    want = plain_negatives(vectors, lambda i: i % 10 == 0)
    assert sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == want
    # The same in several blocks of anchors.
    monkeypatch.setattr("tillhouse.llm.hard_negatives.ANCHOR_BLOCK", 40)
    assert sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())) == want
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def plain_targets(sizes, weights, total_share, max_epochs):
    """Targets by sharing out what is left over until nothing is."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    target, left, open_ = dict.fromkeys(sizes, Fraction(0)), Fraction(total_share) * sum(sizes.values()), set(sizes)
    while left and open_:
        total, share, left = sum(weight[s] for s in open_), left, 0
        for s in list(open_):
            target[s] += share * weight[s] / total
            limit = Fraction(max_epochs) * sizes[s]
            if target[s] >= limit:
                left += target[s] - limit
                target[s] = limit
                open_.discard(s)
    return {s: float(t) for s, t in target.items()}


def test_sources_meet_their_targets(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(0, 60), rng.choice(["a", "b", "B", "ä", None, "hot", "hot", "hot"]), "?") for i in range(3000)]
    rows += [(5000, None, "empty", "?"), (5001, "", "empty", "?"), (None, "x y", "a", "?"), (7, "again " * 9, "a", "?"), (7, "again " * 9, "a", "?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string")
    found = mix_sources(docs, (3, 1, 2), 1.5, 2.0).collect()
    assert len(found) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert r["epochs"] * r["size"] <= r["taken"] <= min(2, r["epochs"] + 1) * r["size"]
    assert all(r["source_size"] == sizes[r["source"]] for r in found)
    assert targets == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2))
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    again = mix_sources(docs.repartition(7).orderBy(F.desc("text")), (3, 1, 2), 1.5, 2.0)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
    assert mix_sources(docs.limit(0)).count() == 0


def test_better_documents_are_likelier_in_the_mix(spark):
    # Made-up texts: half are words, half mostly digits.
    rows = [(i, "plain words here" if i % 2 else "12 345 a78", "s") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mix_sources(docs, total_share=0.4).where("taken > 0").groupBy((F.col("doc_id") % 2).alias("good")).count().collect()
    by_kind = {r["good"]: r["count"] for r in taken}
    # With the weights 1 and 1/8, keys below t take 1 - exp(-t) of the good and 1 - exp(-t / 8) of the others.
    assert by_kind[0] / 2000 == pytest.approx(1 - (1 - by_kind[1] / 2000) ** (1 / 8), abs=0.03)
