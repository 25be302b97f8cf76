"""Exact search for the vectors with the highest inner products, in three phases with one uniform threshold.

A score is a sum over the slices of a vector, and each slice of each stripe of the table ranks its own part of it:

1. Every slice reports the vectors with its ``k`` highest partial scores. Their full scores give, for every query, a
   cutoff that at least ``k`` vectors reach.
2. The cutoff goes to all stripes. A vector that reaches it has a partial score of at least the cutoff divided by the
   number of slices in some slice, so every slice collects just these entries.
3. What the other slices add is resolved for the collected entries only, and the full scores are ranked.

Queries and vectors meet in a grid of stripes of bounded size, so no task holds more than one stripe of each, and only
entries that reach the cutoff are sent on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import Workspace

AT_ONCE = 128


def _matrix(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """One row of whole numbers for every vector; shorter vectors are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    length = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), int(length.max(initial=0))))
    out[np.arange(out.shape[1]) < length[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    return out


def _slices(queries: pa.Table, vectors: pa.Table, scale: int, slices: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The queries' and the vectors' part of every slice."""
    a, b = _matrix(queries["vector"], scale), _matrix(vectors["vector"], scale)
    width = min(a.shape[1], b.shape[1])
    return [(a[:, part], b[:, part]) for part in np.array_split(np.arange(width), slices)]


def _whole(score: np.ndarray) -> pa.Array:
    return pa.array(np.clip(score, -(2.0**63), 2.0**63 - 1024).astype(np.int64))


def _score_lists(k: int, scale: int, slices: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """First phase: full scores of the vectors that some slice ranks among its ``k`` best."""

    def read(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = _slices(queries, vectors, scale, slices)
        own, row = queries["row"].to_numpy(), vectors["row"].to_numpy()
        found, scores = [own[:0]], [np.zeros(0)]
        for a in range(0, len(own), AT_ONCE):
            some = own[a: a + AT_ONCE]
            partial = [q[a: a + AT_ONCE] @ v.T for q, v in parts]
            total = sum(partial)
            self_pair = some[:, None] == row
            listed = np.zeros(total.shape, dtype=bool)
            for p in partial:
                p[self_pair] = -np.inf
                best = np.argpartition(p, max(len(row) - k, 0), axis=1)[:, -k:]
                np.put_along_axis(listed, best, True, axis=1)
            q, v = np.nonzero(listed & ~self_pair)
            found.append(some[q])
            scores.append(total[q, v])
        return pa.table({"row": np.concatenate(found), "score": _whole(np.concatenate(scores))})

    return read


def _resolved(scale: int, slices: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Second and third phase: entries that reach the uniform threshold in a slice, with their full scores."""

    def read(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        parts = _slices(queries, vectors, scale, slices)
        own, row = queries["row"].to_numpy(), vectors["row"].to_numpy()
        cutoff = queries["cutoff"].cast(pa.float64()).fill_null(-np.inf).to_numpy()
        found, at, scores = [own[:0]], [own[:0]], [np.zeros(0)]
        for a in range(0, len(own), AT_ONCE):
            least = cutoff[a: a + AT_ONCE, None]
            collected = np.zeros((len(least), len(row)), dtype=bool)
            for q, v in parts:
                collected |= slices * (q[a: a + AT_ONCE] @ v.T) >= least
            q, v = np.nonzero(collected & (own[a: a + AT_ONCE, None] != row))
            total = sum(np.einsum("ij,ij->i", x[a + q], y[v]) for x, y in parts)
            enough = total >= least[q, 0]
            found.append(own[a + q[enough]])
            at.append(v[enough])
            scores.append(total[enough])
        return pa.table({"row": np.concatenate(found), "found": vectors["id"].take(pa.array(np.concatenate(at))),
                         "score": _whole(np.concatenate(scores))})

    return read


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
                 scale: int = 64, slices: int = 2, stripe: int = 16384, query_stripe: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest inner products for every row that ``is_query`` marks.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal
    scores the smaller ``vec_id``, a 64-bit number, ranks first. A row never finds itself, but repeated rows find each
    other. Vectors that are NULL or hold a NULL, NaN or infinite component take no part; of vectors with different
    lengths the common components count. Scores are exact up to 2**53, then rounded, and end at the bounds of 64 bits.
    """
    ws = Workspace(vectors.sparkSession)
    vector = F.col(embedding).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = ws.write(vectors.where(F.coalesce(finite, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("bigint").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(embedding).alias("vector")), "vectors")
    size = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    across, down = -(-size["all"] // stripe) or 1, -(-size["asking"] // query_stripe) or 1

    def spread(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Deals rows to stripes by a hash, and every row to all stripes of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<bigint>")))

    def meet(asking: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        left = spread(asking, "down", down, "across", across).groupBy("down", "across")
        right = spread(ws.read("vectors").select("row", "id", "vector"), "across", across, "down", down).groupBy("down", "across")
        return left.cogroup(right).applyInArrow(work, schema)

    asking = rows.where("asks").select("row", "vector")
    lists = meet(asking, _score_lists(k, scale, slices), "row bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score")))
    cutoffs = ws.write(lists.withColumn("place", place).where(F.col("place") == k)
                       .select("row", F.col("score").alias("cutoff")), "cutoffs")
    entries = meet(asking.join(cutoffs, "row", "left"), _resolved(scale, slices), "row bigint, found bigint, score bigint")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("found"))
    best = entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(rows.where("asks").select("row", F.col("id").alias("query_id")), "row").select(
        "query_id", "rank", F.col("found").alias("vec_id"), "score")
