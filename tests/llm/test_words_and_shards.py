"""Periodic runs, spelling variants and resharding against brute-force versions.  All texts are made up."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.llm import periodic_runs, resharding, spelling_variants
from panelrank.session import fresh_dir


def runs_by_definition(words):
    """Every maximal stretch with its smallest period, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def repetitive_words(rng):
    words = []
    while len(words) < 400:
        part = [rng.choice("abc") * rng.choice([1, 1, 2]) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 33]))]
        words += (part * rng.randint(1, 12))[: rng.randint(1, 150)]
    return words


def test_runs_are_those_of_the_definition(spark):
    rng = random.Random(3)
    texts = {k: repetitive_words(rng) for k in range(60)} | {60: ["a"] * 5000, 61: ["x", "y"] * 12, 62: ["x", "y"] * 11 + ["x"]}
    rows = [(k, "\n\t ".join(w)) for k, w in texts.items()] + [(70, None), (71, ""), (72, " \n "), (73, "é b " * 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1))
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(found) == len(rows)
    for k, words in texts.items():
        expected = runs_by_definition(words)
        assert [tuple(r) for r in found[k].runs] == expected
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert [(found[k].runs, found[k].collapsed) for k in (70, 71, 72)] == [([], "")] * 3
    assert [tuple(r) for r in found[73].runs] == [(0, 24, 1)] and found[73].collapsed == "é b"


def test_digests_name_the_run_with_the_most_periods(spark):
    text = " ".join(["a", "b", "c"] * 10 + ["-"] + ["d"] * 24 + ["-"] + ["e"] * 24)
    digests = periodic_runs.run_digests(periodic_runs.periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")))
    first, second = digests.orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 31, 24, 1, 24000)
    assert (second.n_runs, second.start, second.exponent_milli) == (0, None, None)
    assert second.runs_sha256 == second.collapsed_sha256 and second.runs_sha256.startswith("e3b0c442")


def one_error_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def test_near_words_are_those_one_error_apart(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("abé") for _ in range(rng.choice([7, 7, 8, 9]))): rng.choice([2, 2, 3, 25, 40, 900]) for _ in range(1200)}
    counts |= {"a" * n: n for n in (7, 8, 9, 300)} | {"short": 50, "onlyonce": 1}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = rows.select("word", F.explode(F.array_repeat(F.lit(0), F.col("n"))).alias("n")).unionByName(spark.createDataFrame([(None, 1)], "word string, n int"))
    found = {r.word: r for r in spelling_variants.spelling_variants(words).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert found.keys() == known.keys()
    forms = {}
    for word, n in known.items():
        near = [w for w in known if one_error_apart(word, w)]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        forms[word] = best if near and known[best] >= 10 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word]), word
        assert found[word].form_n == (known[best] if forms[word] else None)
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert sum(f is not None and forms[f] is not None for f in forms.values()) > 0


def test_blocks_of_words_give_the_same_pairs(spark):
    words = sorted({"".join(p) for p in permutations("aabbccd", 7)})
    vocabulary = spark.createDataFrame([(w + end, i + 2) for i, w in enumerate(words) for end in ("", "x")], "word string, n long")
    one = spelling_variants.near_word_counts(vocabulary)
    many = spelling_variants.near_word_counts(vocabulary, block=150)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect())) and one.count() == 2 * len(words)


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "short words")], "doc_id long, text string")
    assert spelling_variants.spelling_variants(spelling_variants.text_words(docs)).count() == 0
    docs = spark.createDataFrame([(1, "ÀBCDEFG×h abcdefg7HIJKLMN")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.text_words(docs).collect()] == ["Àbcdefg×h", "abcdefg", "hijklmn"]


def test_flow_is_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(20):
        supply, cost = rng.integers(0, 4, 3), rng.integers(0, 5, (3, 3)).astype(float)
        capacity = rng.permutation(resharding.even_capacities(int(supply.sum()) + 1, 3))
        flow = resharding.cheapest_flow(supply, capacity, cost)
        assert (flow.sum(1) == supply).all() and (flow.sum(0) <= capacity).all() and (flow >= 0).all()
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        rooms = [j for j, n in enumerate(capacity) for _ in range(n)]
        least = min((sum(cost[i, j] for i, j in zip(units, way)) for way in set(permutations(rooms, len(units)))), default=0)
        assert (flow * cost).sum() == pytest.approx(least)
    with pytest.raises(ValueError):
        resharding.cheapest_flow([5], [2, 2], np.ones((1, 2)))


def test_shards_get_equal_sizes_and_keep_every_row(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randint(0, 400), rng.choice([0, 0, 0, 1, 2, 5]), i) for i in range(3000)] + [(7, None, 1, -1), (None, "", 0, -2), (8, "x", 4, -3), (8, "x", 4, -4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, size int")
    found = resharding.reshard(docs, fresh_dir(spark, "shards"), 7).collect()
    assert sorted((str(r.doc_id), r.text or "", r.size) for r in found) == sorted((str(i), t or "", n) for i, t, _, n in rows)
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in found:
        sizes[r.shard] += len((r.text or "").encode()) + 16
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) < 6 * 816
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    old = {n: shard for _, _, shard, n in rows}
    total = sum(sizes)
    held = [sum(len((t or "").encode()) + 16 for _, t, s, _ in rows if s == k) for k in range(7)]
    moved = sum(len((r.text or "").encode()) + 16 for r in found if old[r.size] != r.shard)
    assert moved <= sum(max(0, h - total // 7) for h in held) + 6 * 816


def test_shards_of_the_right_size_are_not_written(spark):
    docs = spark.createDataFrame([(i, "abcd", i % 4) for i in range(80)], "doc_id long, text string, shard int")
    path = fresh_dir(spark, "shards")
    found = resharding.reshard(docs, path, [400, 400, 300, 500])
    assert sorted((r.shard, r.slot) for r in found.collect()) == [(s, k) for s, n in enumerate([20, 20, 15, 25]) for k in range(n)]
    assert {r.shard for r in spark.read.parquet(path).select("shard").distinct().collect()} == {2, 3}
    assert resharding.reshard(docs.limit(0), fresh_dir(spark, "shards"), 3).count() == 0
