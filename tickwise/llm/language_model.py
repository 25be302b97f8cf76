"""Scoring documents by stupid backoff with counts of word pairs from the whole corpus.

A word costs the share of its pair among what follows the word before it; a pair that no other document has
backs off to ``backoff`` times the word's share of all words. What a document itself holds of a pair and of the word
before doesn't count for it, else every pair would be known.

Pairs are dealt to buckets by hash. Each bucket holds all occurrences of its pairs, so counting them and joining
the counts with the documents happens in one place after a single shuffle. Only a sum for each document leaves
the bucket. Words are counted exactly. Every task holds the counts of frequent words, whose number is bounded; a
bucket gets those of the rare words in its pairs by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from tickwise.llm.words import Words, fold_table, mix, text_words
from tickwise.session import Workspace

#: A word is frequent if it makes up more than this share of all words, so there are fewer frequent words than this.
FREQUENT = 1 << 22
PAIRS_IN_BUCKET = 2_000_000


def _ids(words: Words) -> np.ndarray:
    """Words as 32-bit numbers above 0, so that a pair fits into 64 bits."""
    return np.maximum(words.hashes >> np.uint64(32), np.uint64(1))


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the one before it, 0 for the first of a text, and the text it is in."""
    ids = _ids(words)
    before = np.concatenate([np.zeros(1, np.uint64), ids])[:-1]
    before[words.bounds[:-1][words.counts > 0]] = 0
    return (before << np.uint64(32)) | ids, np.repeat(np.arange(len(words.counts), dtype=np.int32), words.counts)


def _bucket(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(pairs) % np.uint64(buckets)).astype(np.int32)


def _look_up(word: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each word by the sorted ``known`` words; 0 for others."""
    if not len(known):
        return np.zeros(len(word), np.int64)
    at = np.minimum(np.searchsorted(known, word), len(known) - 1)
    return np.where(known[at] == word, values[at], 0)


def _sorted_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The columns ``word`` and ``n`` in the order of words."""
    word, n = table["word"].to_numpy().astype(np.uint64), table["n"].to_numpy()
    order = np.argsort(word)
    return word[order], n[order]


def _own_before(words: Words, owner: np.ndarray) -> np.ndarray:
    """How often the word before each word stands in its text; 0 for the first of a text."""
    _, at, n = np.unique((owner.astype(np.uint64) << np.uint64(32)) | _ids(words), return_inverse=True, return_counts=True)
    before = np.concatenate([np.zeros(1, np.int32), n[at].astype(np.int32)])[:-1]
    before[words.bounds[:-1][words.counts > 0]] = 0
    return before


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all documents, as ``n``; ``docs`` has the column ``text``."""
    table = fold_table()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_ids(words) for _, _, words in text_words(batch.column(0), table)]
            word, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *ids]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(read, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _rare_words(docs: DataFrame, frequent, buckets: int) -> DataFrame:
    """The different rare words (``word``) in the pairs of each ``bucket``."""
    table = fold_table()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, _, words in text_words(batch.column(0), table):
                pairs, _ = _pairs(words)
                bucket = _bucket(pairs, buckets).astype(np.uint64) << np.uint64(32)
                for word in (pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)):
                    rare = (_look_up(word, *frequent.value) == 0) & (word > 0)
                    found.append(bucket[rare] | word[rare])
            both = np.unique(np.concatenate(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array((both >> np.uint64(32)).astype(np.int32)), pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int64))],
                ["bucket", "word"])

    return docs.select("text").mapInArrow(read, "bucket int, word bigint").distinct()


def _others(pairs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each occurrence of a pair: how often documents other than its own have it."""
    order = np.lexsort((owner, pairs))
    p, o = pairs[order], owner[order]

    def run_length(changes: np.ndarray) -> np.ndarray:
        heads = np.flatnonzero(np.concatenate([[True], changes]))
        size = np.diff(np.append(heads, len(p)))
        return np.repeat(size, size)

    new_pair = p[1:] != p[:-1]
    out = np.empty(len(p), dtype=np.int64)
    out[order] = run_length(new_pair) - run_length(new_pair | (o[1:] != o[:-1]))
    return out


def backoff_scores(docs: DataFrame, keep: list[str], text: str = "text", backoff: float = 0.4) -> DataFrame:
    """The columns ``keep`` of every document with ``n_words``, ``log2_score`` and ``perplexity``.

    ``log2_score`` is the sum over all words; the first word of a text has its share of all words.
    Perplexity is 2 to the negative mean. Both are NULL for texts without words, NULL texts included. Copies
    count as other documents. Words are runs of characters other than white space, without ASCII case.
    """
    table = fold_table()
    spark = docs.sparkSession
    source = docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"),
                         F.col(text).cast("string").alias("text"))
    counts = Workspace(spark).write(word_counts(source), "words")
    n_all = counts.agg(F.sum("n")).first()[0] or 1
    counts = counts.select("word", "n", (F.col("n") > n_all / FREQUENT).alias("often"))
    frequent = spark.sparkContext.broadcast(_sorted_counts(counts.where("often").select("word", "n").toArrow()))
    buckets = max(-(-n_all // PAIRS_IN_BUCKET), int(spark.conf.get("spark.sql.shuffle.partitions")))
    log_all = float(np.log2(n_all))
    kept_type = source.schema["kept"].dataType
    dealt = StructType.fromDDL("bucket int, batch bigint, n_docs int, pairs array<bigint>, owners array<int>, "
                               "own array<int>, n_words array<int>").add("kept", ArrayType(kept_type))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs, owners, own = [], [], []
            n_words = np.zeros(batch.num_rows, np.int32)
            for first, last, words in text_words(batch.column(2), table):
                n_words[first:last] = words.counts
                found, owner = _pairs(words)
                pairs.append(found)
                owners.append(owner + np.int32(first))
                own.append(_own_before(words, owner))
            pairs, owners, own = np.concatenate(pairs), np.concatenate(owners), np.concatenate(own)
            bucket = _bucket(pairs, buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            pairs, owners, own = pairs[order].view(np.int64), owners[order], own[order]
            number = batch.column(1)[0].as_py()
            for k in range(buckets):
                part = slice(ends[k], ends[k + 1])
                if k and part.start == part.stop:
                    continue
                # What belongs to the documents themselves travels with the first bucket.
                documents = (n_words, batch.column(0)) if k == 0 else (None, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([number]), pa.array([batch.num_rows], pa.int32()),
                     _one_list(pairs[part]), _one_list(owners[part]), _one_list(own[part]),
                     *(_one_list(x) if k == 0 else pa.nulls(1, pa.list_(t))
                       for x, t in zip(documents, (pa.int32(), batch.column(0).type), strict=True))],
                    dealt.names)

    summed = StructType([f for f in dealt.fields if f.name not in ("bucket", "pairs", "owners", "own")]).add("sums", ArrayType(FloatType()))

    def count(group: pa.Table, rare: pa.Table) -> pa.Table:
        rare_counts = _sorted_counts(rare.select(["word", "n"]))

        def total(word: np.ndarray) -> np.ndarray:
            out = _look_up(word, *frequent.value)
            unknown = np.flatnonzero(out == 0)
            out[unknown] = _look_up(word[unknown], *rare_counts)
            return out

        lists = [group[c].combine_chunks() for c in ("pairs", "owners", "own")]
        size = lists[0].value_lengths().to_numpy()
        pairs, owner, own = (x.flatten().to_numpy() for x in lists)
        pairs = pairs.view(np.uint64)
        bounds = np.concatenate([[0], np.cumsum(size)])
        home = np.repeat(np.arange(len(size), dtype=np.int64) << 32, size) + owner
        others = _others(pairs, home)
        first = pairs >> np.uint64(32) == 0
        known = (others > 0) & ~first
        score = np.empty(len(pairs))
        score[known] = np.log2(others[known] / (total(pairs[known] >> np.uint64(32)) - own[known]))
        score[~known] = np.log2(total(pairs[~known] & np.uint64(0xFFFFFFFF))) - log_all + np.where(first[~known], 0, np.log2(backoff))
        sums = []
        for i, n in enumerate(group["n_docs"].to_pylist()):
            part = slice(bounds[i], bounds[i + 1])
            sums.append(np.bincount(owner[part], score[part], n).astype(np.float32))
        out = group.drop_columns(["bucket", "pairs", "owners", "own"])
        return out.append_column("sums", pa.array(sums, pa.list_(pa.float32())))

    result = StructType([*kept_type.fields, *StructType.fromDDL("n_words bigint, log2_score double").fields])

    def gather(group: pa.Table) -> pa.Table:
        score = np.sum([s.values.to_numpy() for s in group["sums"]], axis=0, dtype=np.float64)
        head = next(i for i, k in enumerate(group["kept"]) if k.is_valid)
        kept, n_words = group["kept"][head].values, group["n_words"][head].values
        score = pa.array(score, mask=n_words.to_numpy() == 0)
        return pa.Table.from_arrays([*kept.flatten(), n_words.cast(pa.int64()), score], result.names)

    rare = _rare_words(source, frequent, buckets).join(counts.where("not often"), "word").select("bucket", "word", "n")
    scored = (source.mapInArrow(deal, dealt).groupBy("bucket").cogroup(rare.groupBy("bucket")).applyInArrow(count, summed)
              .groupBy("batch").applyInArrow(gather, result))
    return scored.withColumn("perplexity", F.pow(F.lit(2.0), -F.col("log2_score") / F.col("n_words")))


def _one_list(values) -> pa.Array:
    """A list column of one row that holds all values."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
