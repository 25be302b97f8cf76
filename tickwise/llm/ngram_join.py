"""Joining documents by the Jaccard similarity of their word n-grams.

The document by n-gram incidence matrix, multiplied with its transpose, holds the overlap of every pair. The
product is taken in blocks, and only where size bounds leave a chance:

* A pair that is similar enough must share some of the first n-grams of both documents, in any fixed order
  of all n-grams. The order puts common n-grams last, so passages that many documents share pair nothing, and
  asking for several shared ones leaves out pairs that meet by chance.
* Documents with equal n-gram sets are one row of the matrix.
* Of the documents that share such an n-gram, each is first compared with one pivot only, the one that has the
  fewest n-grams of its own. Whatever is linked through pivots already forms a component, and only pairs across components are compared afterwards. A
  group of near copies costs a few comparisons a document instead of all its pairs, and no link between
  components is lost.

Overlaps are then counted on the whole sets of the remaining pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

from tickwise.llm.components import connected
from tickwise.llm.sketches import is_member, levels, membership
from tickwise.llm.words import Words, fold_table, text_words
from tickwise.session import Workspace

CELL_BITS = 24
#: A document of n shingles must share one more of its first ones for every SHINGLES_PER_SHARED shingles.
SHINGLES_PER_SHARED = 50
#: Two documents share many pivots' shingles in part only, so a comparison with a pivot asks for fewer.
PIVOT_SHARED = 2
COMMON_IN_BATCH = 3


def _shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and where each text's begin; a text of fewer than ``n`` words is one shingle."""
    grams, at = words.grams(n)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        place = np.searchsorted(at, words.bounds[short])
        grams = np.insert(grams, place, words.wholes()[short])
    sizes = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    return grams, np.concatenate([[0], np.cumsum(sizes)])


def common_cells(docs: DataFrame, n: int) -> np.ndarray:
    """How common the n-grams of each hash cell are, from all documents; see ``sketches.levels``."""
    table = fold_table()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [(_shingles(words, n)[0] >> np.uint64(64 - CELL_BITS)).astype(np.uint32)
                     for _, _, words in text_words(batch.column(0), table)]
            cells = np.sort(np.concatenate(cells)) if cells else np.zeros(0, np.uint32)
            heads = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else cells
            count = np.diff(np.append(heads, len(cells)))
            often = count >= COMMON_IN_BATCH
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells[heads[often]].astype(np.int64)), pa.array(count[often].astype(np.int64))], ["cell", "n"])

    return levels(docs.select("text").mapInArrow(read, "cell bigint, n bigint"), "cell", "n", CELL_BITS)


def _ordered_sets(words: Words, n: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, common ones last. A shingle is its level and 59 bits of its hash."""
    grams, bounds = _shingles(words, n)
    level = np.minimum(common[grams >> np.uint64(64 - CELL_BITS)], 15).astype(np.uint64)
    keys = ((level << np.uint64(59)) | (grams >> np.uint64(5))).view(np.int64)
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        keys_of = np.sort(keys[first:last])
        yield keys_of[np.concatenate([[True], keys_of[1:] != keys_of[:-1]])] if last > first else keys_of


def _with_sets(docs: DataFrame, n: int, common, percent: int | None, wanted=None) -> DataFrame:
    """Adds ``set_key``, ``n_shingles`` and ``shingles`` in place of ``text``, the last column of ``docs``.

    With ``percent``, only the first shingles are listed: as many as surely hold the number that the document
    must share with every other one that is so similar to it. With ``wanted``, a membership summary, rows are
    left out whose first column, a hash, surely isn't in it.
    """
    table = fold_table()
    carried = docs.columns[:-1]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted is not None:
                hashes = batch.column(0).to_numpy().view(np.uint64)
                batch = batch.filter(pa.array(is_member(wanted.value, hashes)))
            keys, sizes, parts = [], [], []
            for _, _, words in text_words(batch.column(len(carried)), table):
                for own in _ordered_sets(words, n, common.value):
                    size = len(own)
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if size else None)
                    sizes.append(size)
                    parts.append(own if percent is None else own[: _first_shingles(size, percent)])
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                [*carried, "set_key", "n_shingles", "shingles"])

    added = StructType.fromDDL("set_key binary, n_shingles bigint, shingles array<bigint>")
    return docs.mapInArrow(read, StructType(docs.select(*carried).schema.fields + added.fields))


def _first_shingles(size: int, percent: int) -> int:
    """So many of its first shingles hold the required number of those shared with a similar document.

    Similar documents share ``percent`` per cent of the larger one at least. Behind the k-th shared shingle
    stand all further shared ones, which leaves so many places before it.
    """
    return size - -(-percent * size // 100) + 1 + size // SHINGLES_PER_SHARED


def _required(a: Column, b: Column, percent: int) -> Column:
    """How many of their first shingles two similar documents share at least."""
    return F.least(1 + F.floor(F.least(a, b) / SHINGLES_PER_SHARED), F.ceil(F.greatest(a, b) * percent / 100))


def _reachable(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with this overlap have the wanted similarity."""
    return (100 + percent) * overlap >= percent * (a + b)


def similar_groups(docs: DataFrame, keep: list[str], order: str = "doc_id", text: str = "text", n: int = 5,
                   percent: int = 80) -> DataFrame:
    """One row for every document: the group of documents that links of high similarity connect it with.

    Two documents link if their sets of ``n``-word shingles have a Jaccard similarity of ``percent`` per cent
    or more. Returns the columns ``keep``, ``text_key`` (SHA-256 of the text), ``n_shingles``, ``component_id``:
    the smallest ``order`` in the group, and ``group_key``, which no other group has. Words are runs of characters other than white
    space, compared without ASCII case. A text of fewer than ``n`` words is one shingle. Texts that are NULL,
    empty or blank have no shingles and are groups of their own. Repeated rows each get a row, in one group.
    """
    ws = Workspace(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    source = docs.select(F.struct(*keep).alias("kept"), F.col(order).alias("place"), F.sha2(body, 256).alias("text_key"),
                         F.monotonically_increasing_id().alias("row"), body.alias("text"))
    common = sc.broadcast(common_cells(source, n))
    members = ws.write(_with_sets(source, n, common, percent).withColumn("n_first", F.size("shingles")), "members")

    alike = ws.write(members.where("n_shingles > 0").groupBy("set_key")
                     .agg(F.min("row").alias("set"), F.count("*").alias("n_rows")), "sets")
    repeated = alike.where("n_rows > 1").select("set_key", "set")
    # Most shingles are of one document only, so a posting carries only its row and place until those are gone.
    postings = (members.join(repeated, "set_key", "left").where("set is null or row = set")
                .select("row", F.posexplode("shingles").alias("before", "shingle")))
    counts = postings.groupBy("shingle").agg(F.count("*").alias("n_docs")).where("n_docs > 1").select("shingle")
    seen = ws.write(postings.join(counts, "shingle"), "seen")
    of_row = Window.partitionBy("row")
    seen = (seen.join(members.select("row", "n_shingles", "n_first"), "row")
            .withColumn("strange", F.col("n_first") - F.count("*").over(of_row)).drop("n_first"))
    # The document with the fewest shingles of its own is the likeliest original, which all its copies resemble.
    pivots = seen.groupBy("shingle").agg(F.min(F.struct("strange", "row", "n_shingles")).alias("pivot"))
    shared = ws.write(seen.drop("strange").join(pivots, "shingle"), "shared")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) of rows that are similar enough, counted on their whole sets."""
        pairs = ws.write(pairs, f"{name}_pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        wanted = ws.write(members.select("row", "text_key").join(wanted, "row"), f"{name}_wanted")
        # The summary of wanted texts keeps all others out of the shuffle.
        place = F.xxhash64("text_key").alias("place")
        summary = sc.broadcast(membership(wanted.select(place), "place"))
        texts = docs.select(F.sha2(body, 256).alias("text_key"), body.alias("text")).select(place, "text_key", "text")
        sets = _with_sets(texts, n, common, None, summary).groupBy("text_key").agg(F.first("shingles").alias("shingles"))
        sets = ws.write(sets.join(wanted, "text_key").select("row", "shingles"), f"{name}_sets")
        left = sets.select(F.col("row").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("row").alias("b"), F.col("shingles").alias("y"))
        both = pairs.join(left, "a").join(right, "b")
        near = _reachable(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y"), percent)
        return ws.write(both.where(near).select("a", "b"), f"{name}_near")

    def enough(pairs: DataFrame, most: int | None = None) -> DataFrame:
        """Of rows (a, b, a_size, b_size), one for each shared shingle, the pairs that share as many as required.

        With ``most``, no more than that are required.
        """
        sizes = F.col("a_size"), F.col("b_size")
        possible = pairs.where(_reachable(F.least(*sizes), *sizes, percent))
        counted = possible.groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("n"))
        required = _required(*sizes, percent)
        return counted.where(F.col("n") >= (required if most is None else F.least(required, F.lit(most)))).select("a", "b")

    to_pivot = links(enough(shared.where(F.col("row") != F.col("pivot.row")).select(
        F.col("pivot.row").alias("a"), F.col("row").alias("b"),
        F.col("pivot.n_shingles").alias("a_size"), F.col("n_shingles").alias("b_size")), PIVOT_SHARED), "pivot")
    found = connected(to_pivot, ws, "first")

    # Pairs across components. At least one of the two isn't in the pivot's component; if both aren't, the
    # smaller row takes the left side, so that each shared shingle counts once.
    own = found.select(F.col("node").alias("row"), F.col("component").alias("own"))
    of_pivot = found.select(F.col("node").alias("pivot_row"), F.col("component").alias("pivot_own"))
    placed = (shared.withColumn("pivot_row", F.col("pivot.row"))
              .join(own, "row", "left").join(of_pivot, "pivot_row", "left")
              .select("shingle", "row", "n_shingles", "before", F.coalesce("own", "row").alias("own"),
                      (F.coalesce("own", "row") != F.coalesce("pivot_own", "pivot_row")).alias("outside")))
    placed = ws.write(placed, "placed")
    x, y = placed.where("outside").alias("x"), placed.alias("y")
    sizes = F.col("x.n_shingles"), F.col("y.n_shingles")
    # Each of the required shared shingles has fewer than that many shared ones before it; the others are among all
    # that stand behind it. First shingles that no other document has among its first may still be shared.
    behind = _required(*sizes, percent) - 1 + F.least(sizes[0] - F.col("x.before"), sizes[1] - F.col("y.before"))
    across = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.own") != F.col("y.own"))
                    & _reachable(F.least(*sizes, behind), *sizes, percent)
                    & (~F.col("y.outside") | (F.col("x.row") < F.col("y.row"))))
    x_first = F.col("x.row") < F.col("y.row")
    rest = links(enough(across.select(
        F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b"),
        F.when(x_first, F.col("x.n_shingles")).otherwise(F.col("y.n_shingles")).alias("a_size"),
        F.when(x_first, F.col("y.n_shingles")).otherwise(F.col("x.n_shingles")).alias("b_size"))), "rest")
    if not rest.isEmpty():
        found = connected(to_pivot.unionByName(rest), ws, "all")

    groups = alike.join(found, F.col("set") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "set").alias("group"))
    placed_docs = ws.write(members.drop("shingles", "n_first").join(groups, "set_key", "left")
                           .withColumn("group", F.coalesce("group", "row")), "groups")
    smallest = placed_docs.groupBy("group").agg(F.min("place").alias("component_id"))
    return placed_docs.join(smallest, "group").select("kept.*", "text_key", "n_shingles", "component_id", F.col("group").alias("group_key"))
