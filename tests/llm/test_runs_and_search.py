"""Periodic runs, vector search and ranked search on small tables, against plain Python versions. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwise.llm import periodicity, ranked_search, vector_search

RUN_SCHEMA = "doc_id bigint, text string, runs string, kept string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, score string, row string"


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        first = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and first is None:
                first = i
            elif not same and first is not None:
                if i + period - first >= max(12, 2 * period):
                    found.setdefault((first, i + period), period)
                first = None
    return sorted((first, period, end - first) for (first, end), period in found.items())


def looping_texts(seed):
    """Random texts with loops, loops within loops, and loops cut short."""
    rng = random.Random(seed)
    yield " ".join(rng.choice("ab") for _ in range(300))
    for _ in range(12):
        words = []
        while len(words) < 500:
            root = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 120))]
            words += (root * 5)[: int(len(root) * rng.uniform(0.5, 4.5))]
        yield " ".join(words)
    for inner in (3, 17, 50):
        root = ["a", "b"] * inner + ["a"] * rng.randrange(2)
        yield " ".join(["x"] * rng.randrange(3) + root * 4 + root[: inner])
    a, b = ["a"], ["a", "b"]
    while len(b) < 600:
        a, b = b, b + a
    yield " ".join(b)


def test_runs_equal_a_plain_search(spark):
    odd = [None, "", " \n ", "a", "A a " * 6, "one\ttwo\n" * 7, "é ü " * 20, "word " * 30_000]
    texts = [*looping_texts(1), *odd, odd[4]]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], RUN_SCHEMA)
    found = {r["doc_id"]: r for r in periodicity.periodic_runs(docs, keep=["doc_id"]).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words) if len(words) < 10_000 else [(0, 1, len(words))]
        again = {i for start, period, length in want for i in range(start + period, start + length)}
        assert [(r["start"], r["period"], r["length"]) for r in found[k]["runs"]] == want
        assert found[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in again)
    assert periodicity.periodic_runs(docs.limit(0), keep=["doc_id"]).count() == 0


def plain_products(rows, k):
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for at, (i, v) in enumerate(rows):
        if i % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(v, w)), j) for b, (j, w) in enumerate(rows) if b != at)
            yield from ((i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("n", [0, 3, 200])
def test_top_products_equal_all_products(spark, n):
    rng = random.Random(n)
    rows = [(k, [round(rng.gauss(0, 1), 1) for _ in range(6)]) for k in range(n)]
    rows += [*rows[:10], (5, [9.0] * 6), (5, [9.0] * 6), (6, [1.0, 2.0]), (7, []), (10, None), (11, [1.0, None]), (12, [math.nan]),
             (15, [-math.inf])] if n else []
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTOR_SCHEMA)
    for stripes in ({}, {"stripe": 40, "query_stripe": 9, "slices": 3}):
        found = vector_search.top_products(table, F.col("vec_id") % 5 == 0, k=4, **stripes)
        assert sorted(map(tuple, found.collect())) == sorted(plain_products(rows, 4))


def plain_search(docs, items, k):
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))

    docs = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    for item, text in items:
        scores = []
        for i, count in docs:
            length = 75 + 25 * sum(count.values()) * n_docs // max(n_terms, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 12 * length)) for t, times in terms(text).items() if t in count)
            if score > 0:
                scores.append((-score, i is None, i))
        yield from ((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1))


def test_ranked_search_equals_scoring_every_document(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(40)] + ["Ünï", "漢字", "of", "The"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]

    def text(n):
        return " ".join(rng.choices(vocabulary, weights, k=n))

    docs = [(k, text(rng.randrange(1, 60))) for k in range(150)]
    docs += [*docs[:9], (200, None), (201, ""), (202, "?!"), (None, text(9)), (203, text(30_000))]
    items = [(f"q{k}", text(rng.randrange(1, 25))) for k in range(30)] + [("q1", "of of THE"), ("odd", None), ("none", "absent"), (None, "of")]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id bigint, text string, score string, row string")
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id string, text string, rank string")
    want = sorted(plain_search(docs, items, 6), key=str)
    for block in (2000, 7):
        assert sorted(map(tuple, ranked_search.search(table, asked, k=6, block=block).collect()), key=str) == want
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0


def test_shared_terms_are_added_once():
    queries = [[1, 2, 3, 4], [1, 2, 3], [3, 2, 1, 0, 0], [0, 0, 4]]
    plan = ranked_search.plan_sharing(queries, 5)
    separate = sum(len(q) - 1 for q in queries)
    shared = sum(len(a) for a, _ in plan.levels) + len(plan.nodes) - len(queries)
    assert shared < separate
