"""Ranked lexical search for many queries at once, sharing the work that queries have in common.

Every query asks for the documents that hold its terms, weighed by rarity and by how often a document of its length
holds them. Benchmarks and query logs repeat terms a lot, so the terms that stand together in several queries are mined
first: each such set becomes a node, and nodes combine to larger nodes and to queries. For every document the partial
score of a node is computed once and used by all queries that share it.

Scores are integers, so the order in which terms are added never changes a result. Documents are read twice: once for
the statistics of all query terms, and once for each block of queries, to score them. A task keeps only its best
documents for each query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.sketches import is_member, membership
from tickwise.llm.words import fold_table, text_words
from tickwise.session import Workspace

WORD_ASCII = "0123456789abcdefghijklmnopqrstuvwxyz"
CELLS = 1 << 22
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SharingPlan:
    """Partial scores to compute: first one for each term, then level by level the sum of two earlier ones.

    ``levels`` holds the two parts of every node of a level. ``nodes`` lists what adds up to each query, query after
    query from ``starts`` on.
    """

    n_terms: int
    levels: tuple[tuple[np.ndarray, np.ndarray], ...]
    nodes: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return self.n_terms + sum(len(a) for a, _ in self.levels)

    def scores(self, partial: np.ndarray) -> np.ndarray:
        """Scores of all queries, from a table of partial scores whose first ``n_terms`` rows are filled."""
        done = self.n_terms
        for a, b in self.levels:
            np.add(partial[a], partial[b], out=partial[done: done + len(a)])
            done += len(a)
        return np.add.reduceat(partial[self.nodes], self.starts, axis=0)


def plan_sharing(queries: list[list[int]], n_terms: int) -> SharingPlan:
    """Mines the term sets that queries share. Each query lists at least one term, repeated terms repeatedly.

    Terms stand in order of how many queries hold them, so that common sets are neighbours. Neighbours that stand
    together in two queries or more become one node; this repeats with the nodes until nothing is shared any more.
    """
    held = Counter(t for q in queries for t in set(q))
    left = [sorted(q, key=lambda t: (-held[t], t)) for q in queries]
    levels, size = [], n_terms
    while True:
        shared = Counter(pair for q in left for pair in set(zip(q, q[1:])))
        made: dict[tuple[int, int], int] = {}
        for k, q in enumerate(left):
            short, i = [], 0
            while i < len(q):
                pair = tuple(q[i: i + 2])
                if shared[pair] > 1:
                    short.append(made.setdefault(pair, size + len(made)))
                    i += 2
                else:
                    short.append(q[i])
                    i += 1
            left[k] = short
        if not made:
            break
        levels.append(tuple(np.array(part) for part in zip(*made, strict=True)))
        size += len(made)
    starts = np.cumsum([0, *map(len, left)])[:-1]
    return SharingPlan(n_terms, tuple(levels), np.array([n for q in left for n in q], dtype=np.int64), starts)


class BestRows:
    """The ``k`` best (score, id) of every query so far: highest scores, then smallest ids."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.cutoff = np.ones(n_queries, dtype=np.int64)
        self.query = self.score = self.id = np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes the scores of some documents in every query; those below 1 never count."""
        query, doc = np.nonzero(scores >= self.cutoff[:, None])
        if not len(query):
            return
        parts = ((self.query, query), (self.score, scores[query, doc]), (self.id, ids[doc]))
        query, score, found = (np.concatenate(p) for p in parts)
        order = np.lexsort((found, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[rank < self.k], query[rank < self.k]
        self.query, self.score, self.id = query, score[order], found[order]
        full = rank[rank < self.k] == self.k - 1
        self.cutoff[query[full]] = self.score[full]


def _query_terms(items: DataFrame) -> DataFrame:
    """Rows (row, term, times) for every term of a query; terms are 64-bit hashes."""
    table = fold_table(WORD_ASCII)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in text_words(batch.column(1), table):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(np.repeat(np.arange(last - first), words.counts))),
                     pa.array(words.hashes.view(np.int64))], ["row", "term"])

    return items.select("row", "text").mapInArrow(read, "row bigint, term bigint").groupBy("row", "term").agg(
        F.count("*").alias("times"))


def _term_statistics(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows (term, n_docs, n_terms) for all query terms and some others; the row without a term counts all documents.

    ``n_docs`` counts documents with the term, or with any term. Only the last row has ``n_terms``, the terms of all
    documents with repeats.
    """
    table = fold_table(WORD_ASCII)
    cells = docs.sparkSession.sparkContext.broadcast(membership(terms, "term"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in text_words(batch.column(0), table):
                near = is_member(cells.value, words.hashes)
                term = words.hashes[near]
                owner = np.repeat(np.arange(len(words.counts)), words.counts)[near]
                order = np.lexsort((owner, term))
                term, owner = term[order], owner[order]
                new = np.ones(len(term), dtype=bool)
                new[1:] = (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])
                term, n = np.unique(term[new], return_counts=True)
                columns = [pa.array([*term.view(np.int64), None], pa.int64()),
                           pa.array(np.append(n, np.count_nonzero(words.counts))),
                           pa.array(np.append(np.zeros_like(n), len(words.hashes)))]
                yield pa.RecordBatch.from_arrays(columns, ["term", "n_docs", "n_terms"])

    counted = docs.select("text").mapInArrow(count, "term bigint, n_docs bigint, n_terms bigint")
    return counted.groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms"))


def _best_documents(docs: DataFrame, wanted: pa.Table, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Rows (row, doc_id, score): every task's best documents for the queries whose weighed terms are ``wanted``."""
    rows, query = np.unique(wanted["row"].to_numpy(), return_inverse=True)
    vocabulary, term = np.unique(wanted["term"].to_numpy().view(np.uint64), return_inverse=True)
    weight = np.zeros(len(vocabulary), dtype=np.int64)
    weight[term] = wanted["weight"].to_numpy()
    queries: list[list[int]] = [[] for _ in rows]
    for q, t, times in zip(query.tolist(), term.tolist(), wanted["times"].to_pylist(), strict=True):
        queries[q] += [t] * times
    shared = docs.sparkSession.sparkContext.broadcast(
        (rows, vocabulary, weight, *(getattr(plan_sharing(queries, len(vocabulary)), f) for f in ("levels", "nodes", "starts"))))
    table = fold_table(WORD_ASCII)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, vocabulary, weight, *parts = shared.value
        plan = SharingPlan(len(vocabulary), *parts)
        best = BestRows(len(rows), k)
        at_once = max(1, CELLS // (plan.size + len(plan.nodes)))
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            for first, _, words in text_words(batch.column(1), table):
                for a in range(0, len(words.counts), at_once):
                    n = words.counts[a: a + at_once]
                    hashes = words.hashes[words.bounds[a]: words.bounds[a + len(n)]]
                    term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                    known = vocabulary[term] == hashes
                    key, tf = np.unique(term[known] * len(n) + np.repeat(np.arange(len(n)), n)[known], return_counts=True)
                    term, doc = np.divmod(key, len(n))
                    length = 75 + 25 * n * n_docs // n_terms
                    partial = np.zeros((plan.size, len(n)), dtype=np.int64)
                    partial[term, doc] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
                    best.add(plan.scores(partial), ids[first + a: first + a + len(n)])
        found = pa.array(best.id, mask=best.id == _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(rows[best.query]), found, pa.array(best.score)], ["row", "doc_id", "score"])

    return docs.mapInArrow(read, "row bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", block: int = 2000) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters and digits, compared without ASCII case; texts that are NULL or have none find nothing and
    are never found. Only scores above 0 count. Of equal scores the smaller ``doc_id``, a 64-bit number, ranks first and
    NULL last. Repeated items and documents each count on their own. Items are searched in blocks of about ``block``;
    each reads the documents once more.
    """
    ws = Workspace(docs.sparkSession)
    items = ws.write(items.select(F.monotonically_increasing_id().alias("row"), F.col(item_id).alias("item_id"),
                                  F.col(item_text).cast("string").alias("text")), "items")
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    terms = ws.write(_query_terms(items), "item_terms")
    counts = ws.write(_term_statistics(source, terms), "term_counts")
    totals = counts.where("term IS NULL").first()
    n_docs, n_terms = (totals["n_docs"], totals["n_terms"]) if totals else (0, 0)
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("n_docs") + 1)))
    blocks = -(-items.count() // block)
    weighed = ws.write(terms.join(counts, "term").where(F.lit(n_terms > 0)).select(
        "row", "term", "times", weight.alias("weight"), F.pmod(F.xxhash64("row"), F.lit(max(blocks, 1))).alias("block"))
                       .where("weight > 0"), "weighed_terms")
    found = None
    for b in range(blocks):
        wanted = weighed.where(F.col("block") == b).drop("block").toArrow()
        if wanted.num_rows:
            part = ws.write(_best_documents(source, wanted, n_docs, n_terms, k), f"best_{b}")
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = items.select("row", F.lit(0).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("score")).where("false")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items.select("row", "item_id"), "row").select("item_id", "rank", "doc_id", "score")
