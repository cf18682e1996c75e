"""Benchmark leaks that are easy to mistake, outlier distances and shards of copies, on rows made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import quality_rules
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.sharding import assign_shards


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    questions = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["reparameterised"] for r in find_contamination(docs, questions).collect()}


def test_statements_are_not_changed_copies_of_short_questions(spark):
    items = ["What is the capital of France?", "If a train needs 3 hours for 240 miles, how many miles does it cover in 5 hours?"]
    texts = [
        "Berlin is the capital of Germany.",
        "He asked: what is the capital of France? Nobody knew.",
        "If a train needs 4 hours for 300 miles, how many miles does it cover in 7 hours? Think first.",
        "If a train needs fuel, it covers 300 miles in 4 hours.",
    ]
    assert leaks(spark, texts, items) == {(1, 0): False, (2, 1): True}


def test_questions_without_spaces_are_found_inside_longer_lines(spark):
    question = "法国的首都是哪座城市"
    texts = [f"老师问学生{question}然后大家一起回答", "法国的城市很多首都是巴黎", f"{question}？"]
    assert set(leaks(spark, texts, [question])) == {(0, 0), (2, 0)}


def plain_estimate(x, floors):
    """Centre and covariance of the half of ``x`` that lies closest together, by concentration steps over all rows."""
    floor = np.diag(np.square(floors))
    centre = np.median(x, axis=0)
    spread = np.diag((1.4826 * np.median(np.abs(x - centre), axis=0)) ** 2) + floor
    best = None
    while True:
        away = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
        core = x[away <= np.median(away)]
        centre, spread = core.mean(axis=0), quality_rules.CORE_CONSISTENCY * np.cov(core.T, bias=True) + floor
        if best and np.linalg.det(spread) >= 0.99 * np.linalg.det(best[1]):
            return best
        best = (centre, spread)


def drawn_towards(wide, own, n):
    share = n / (n + quality_rules.PRIOR_DOCUMENTS)
    apart = own[0] - wide[0]
    centre = share * own[0] + (1 - share) * wide[0]
    return centre, share * own[1] + (1 - share) * wide[1] + share * (1 - share) * np.outer(apart, apart)


def test_distances_equal_estimates_over_all_rows(spark):
    rng = random.Random(11)
    rows = []
    for i in range(900):
        lang, source = rng.choice([("en", "a"), ("en", "a"), ("en", "b"), (None, "a")])
        letters = "abcdefghij" if source == "a" else "abc"
        words = ["".join(rng.choices(letters, k=rng.randint(2, 6 + (lang is None)))) for _ in range(rng.randint(60, 150))]
        rows.append((i, " ".join(words + ["#"] * rng.choice([0, 0, 0, 1, 2])) + ("\nsame line" * rng.choice([1, 1, 2])), lang, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    stats = quality_rules.features(quality_rules.with_statistics(docs, "doc_id", "text", ("lang", "source")))
    found = {r["doc_id"]: r["distance"] for r in quality_rules.judge_quality(docs).collect() if not r["base_failed"]}
    x = {r["doc_id"]: [r[f"x{i}"] for i in range(4)] for r in stats.collect() if r["doc_id"] in found}
    floors = list(quality_rules.FEATURES.values())

    def of(chosen):
        members = np.array([x[i] for i, _, lang, source in rows if i in x and chosen(lang, source)])
        return plain_estimate(members, floors), len(members)

    everything, _ = of(lambda lang, source: True)
    for group in {(lang, source) for _, _, lang, source in rows}:
        estimate = drawn_towards(everything, *of(lambda lang, source: lang == group[0]))
        centre, spread = drawn_towards(estimate, *of(lambda lang, source: (lang, source) == group))
        for i, _, lang, source in rows:
            if i in x and (lang, source) == group:
                away = np.array(x[i]) - centre
                # Cells and ties move the core by a few documents.
                assert found[i] == pytest.approx(away @ np.linalg.inv(spread) @ away, rel=0.15, abs=0.15)


def test_copies_with_different_metadata_share_a_shard(spark):
    rng = random.Random(3)
    texts = [f"text {i} " * rng.randint(1, 30) for i in range(600)] + [f"copied {i % 9} " * 12 for i in range(120)]
    rows = [(i, text, rng.choice([0, 1, 2, None])) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang int")
    size = F.octet_length("text") + 1
    found = assign_shards(docs, {"length": F.log2(size), "language": F.col("lang")}, size, 5).collect()
    shards, weights = {}, [0] * 5
    for r in found:
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        weights[r["shard"]] += r["size"]
    assert len(found) == len(texts) and all(len(s) == 1 for s in shards.values())
    assert max(weights) < 1.1 * min(weights)
