"""Finding benchmark passages in documents by winnowed fingerprints.

Winnowing slides a window over the hashes of all ``gram``-word runs and keeps the smallest hash of each
window. A window spans ``passage`` words, so any shared run of that many words has the same smallest hash
on both sides: no shared passage can be missed. A document window whose fingerprint may occur in the
benchmark is extended to a hash of all its words, and these are joined with the benchmark's windows.

The fingerprints reach the tasks as a bit table of fixed size. A larger benchmark fills it more, which
lets more windows through to the join but never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.llm.sketches import is_member, membership
from tickwise.llm.words import Words, fold_table, text_words
from tickwise.session import Workspace

WORD_ASCII = "0123456789abcdefghijklmnopqrstuvwxyz"
WINDOWS = "array<struct<pos:int,size:int,window:bigint>>"
_windows_type = pa.list_(pa.struct([("pos", pa.int32()), ("size", pa.int32()), ("window", pa.int64())]))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _fingerprints(words: Words, passage: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window of ``passage`` words: its fingerprint, the hash of all its words, its first word."""
    window, at = words.grams(passage)
    if not len(at):
        return window, window, at
    gram_hash = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    value, where = words.grams(gram)
    gram_hash[where] = value
    return sliding_min(gram_hash, passage - gram + 1)[at], window, at


def item_windows(items: DataFrame, item_id: str, text: str, passage: int = 13, gram: int = 5) -> DataFrame:
    """Rows (item_id, window, size, fingerprint) of every benchmark window.

    An item of fewer words than ``passage`` is one window, and its own fingerprint. Items without words
    have none.
    """
    table = fold_table(WORD_ASCII)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in text_words(batch.column(1), table):
                mark, window, at = _fingerprints(words, passage, gram)
                owner = np.searchsorted(words.bounds, at, side="right") - 1
                counts = words.counts
                short = np.flatnonzero((counts > 0) & (counts < passage))
                whole = words.wholes()[short] if len(short) else window[:0]
                ids = batch.column(0).slice(first, last - first).take(pa.array(np.concatenate([owner, short])))
                size = np.concatenate([np.full(len(at), passage), counts[short]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.concatenate([window, whole]).view(np.int64)), pa.array(size),
                     pa.array(np.concatenate([mark, whole]).view(np.int64))],
                    ["item_id", "window", "size", "fingerprint"])

    source = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(read, "item_id string, window bigint, size int, fingerprint bigint")


def candidate_windows(docs: DataFrame, text: str, index: DataFrame, passage: int = 13, gram: int = 5) -> DataFrame:
    """The other columns of ``docs`` with ``n_words`` and the windows whose fingerprint the index may hold."""
    table = fold_table(WORD_ASCII)
    cells = docs.sparkSession.sparkContext.broadcast(membership(index, "fingerprint"))
    short_sizes = [r["size"] for r in index.where(F.col("size") < passage).select("size").distinct().collect()]
    carried = [c for c in docs.columns if c != text]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, owners, found = [], [], []
            for first, _, words in text_words(batch.column(len(carried)), table):
                mark, window, at = _fingerprints(words, passage, gram)
                hits = [(passage, at, window, mark)]
                hits += [(n, where, value, value) for n in short_sizes for value, where in [words.grams(n)]]
                for n, where, value, mark in hits:
                    near = np.flatnonzero(is_member(cells.value, mark))
                    where = where[near]
                    owner = np.searchsorted(words.bounds, where, side="right") - 1
                    owners.append(owner + first)
                    found.append((where - words.bounds[owner], np.full(len(near), n), value[near].view(np.int64)))
                counts.append(words.counts)
            owner = np.concatenate(owners) if owners else np.zeros(0, dtype=np.int64)
            order = np.argsort(owner, kind="stable")
            fields = [np.concatenate([f[k] for f in found])[order] if found else np.zeros(0) for k in range(3)]
            spans = pa.StructArray.from_arrays(
                [pa.array(f.astype(t)) for f, t in zip(fields, (np.int32, np.int32, np.int64), strict=True)],
                fields=list(_windows_type.value_type))
            ends = np.searchsorted(owner[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            windows = pa.ListArray.from_arrays(pa.array(ends), spans).cast(_windows_type)
            n_words = np.concatenate(counts) if counts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(carried)], pa.array(n_words.astype(np.int64)), windows],
                [*carried, "n_words", "windows"])

    added = StructType.fromDDL(f"n_words bigint, windows {WINDOWS}")
    schema = StructType(docs.select(*carried).schema.fields + added.fields)
    return docs.select(*carried, F.col(text).cast("string")).mapInArrow(read, schema)


def covered(spans: F.Column) -> F.Column:
    """How many positions an array of (pos, size) spans covers."""
    return F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["pos"] + s["size"] - F.greatest(a["end"], s["pos"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], s["pos"] + s["size"]).alias("end")),
        lambda a: a["n"]).cast("long")


def benchmark_overlap(docs: DataFrame, items: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", passage: int = 13, percent: int = 5) -> DataFrame:
    """One row for every document: how much of it stands in the benchmark.

    Returns the columns ``keep`` with ``text_key`` (SHA-256 of the text), ``n_words``, ``n_hit`` (words
    inside a shared window), ``items`` (sorted ids of the items that share one) and ``contaminated``: at
    least one word and ``percent`` per cent of all words are hit. Words are runs of letters and digits,
    compared without ASCII case. Texts that are NULL or have no words are never hit. Equal texts are
    looked up once; repeated rows each get their own result. Items with a NULL id count as hits without
    being listed.
    """
    ws = Workspace(docs.sparkSession)
    index = ws.write(item_windows(items, item_id, item_text, passage), "item_windows")
    key = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    source = docs.select(F.struct(*keep).alias("kept"), key.alias("text_key"), F.col(text).alias("text"))
    scanned = ws.write(candidate_windows(source, "text", index, passage), "document_windows")
    near = scanned.where(F.size("windows") > 0).groupBy("text_key").agg(F.first("windows").alias("windows"))
    found = near.select("text_key", F.inline("windows")).join(index.drop("fingerprint"), ["window", "size"])
    hits = found.groupBy("text_key").agg(
        covered(F.collect_set(F.struct("pos", "size"))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    hits = ws.write(hits, "hits")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (scanned.drop("windows").join(hits, "text_key", "left")
            .select("kept.*", "text_key", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated")))
