"""Language identification by prediction by partial matching (PPM) over bytes.

For every language a tree of byte contexts counts what follows the last one to three bytes. A byte that a
context has never seen costs an escape to the next shorter context. Once learnt, the statistics are frozen, so
the code length of every byte after every context is a constant: the trees are compiled to tables and a text is
scored by table lookups. The language that codes the whole text in the fewest bits wins.

Bytes are folded to 64 symbols first: letters without case, one symbol for all other ASCII, and classes of the
bytes of other scripts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.llm.words import text_chunks

SYMBOLS = 64
UNKNOWN = "und"


def _fold() -> np.ndarray:
    byte = np.arange(256)
    table = np.zeros(256, dtype=np.int32)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:192] = 27 + (byte[128:192] & 31)
    table[192:] = 59 + byte[192:] % 5
    return table


FOLD = _fold()


def context_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text, as one number of four symbols."""
    symbol = FOLD[data]
    code = symbol.copy()
    heads = offsets[:-1]
    for back in (1, 2, 3):
        before = np.zeros_like(symbol)
        before[back:] = symbol[:-back]
        for k in range(back):
            at = heads + k
            before[at[at < len(before)]] = 0
        code |= before << (6 * back)
    return code


@dataclass(frozen=True)
class PpmModel:
    """Code lengths in bits: ``seen`` codes with a row of ``lengths`` each; others escape to two-byte contexts."""

    languages: tuple[str, ...]
    seen: np.ndarray
    lengths: np.ndarray
    escape: np.ndarray
    shorter: np.ndarray

    def index(self) -> np.ndarray:
        rows = np.full(SYMBOLS**4, -1, dtype=np.int32)
        rows[self.seen] = np.arange(len(self.seen), dtype=np.int32)
        return rows

    def bits(self, data: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> np.ndarray:
        """The code length of every text in every language."""
        code = context_codes(data, offsets)
        row = index[code]
        cost = self.lengths[row]
        new = np.flatnonzero(row < 0)
        cost[new] = self.escape[code[new] >> 6] + self.shorter[code[new] & (SYMBOLS**3 - 1)]
        total = np.zeros((len(data) + 1, len(self.languages)))
        np.cumsum(cost, axis=0, out=total[1:])
        return total[offsets[1:]] - total[offsets[:-1]]


def compile_trees(codes: np.ndarray, counts: np.ndarray, owner: np.ndarray, languages: tuple[str, ...]) -> PpmModel:
    """Turns counts of four-symbol codes by language into tables of code lengths."""
    seen = np.unique(codes)
    width = len(languages)
    lengths = np.zeros((max(len(seen), 1), width), np.float32)
    escape = np.zeros((SYMBOLS**3, width), np.float32)
    shorter = np.zeros((SYMBOLS**3, width), np.float32)
    for k in range(width):
        own, n = codes[owner == k], counts[owner == k].astype(float)
        chance = np.full(SYMBOLS, 1 / SYMBOLS)
        for order in range(3):  # contexts of 0, 1 and 2 symbols
            table = np.bincount(own & (SYMBOLS ** (order + 1) - 1), n, SYMBOLS ** (order + 1)).reshape(-1, SYMBOLS)
            total, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
            lower = np.tile(chance.reshape(-1, SYMBOLS), (SYMBOLS if order else 1, 1))
            weight = np.maximum(total + kinds, 1)
            chance = np.where(total == 0, lower, np.where(table > 0, table / weight, kinds / weight * lower))
        shorter[:, k] = -np.log2(chance.reshape(-1))
        total, kinds = np.bincount(own >> 6, n, SYMBOLS**3), np.bincount(own >> 6, minlength=SYMBOLS**3)
        known = total > 0
        escape[known, k] = -np.log2(kinds[known] / (total + kinds)[known])
        lengths[: len(seen), k] = escape[seen >> 6, k] + shorter[seen & (SYMBOLS**3 - 1), k]
        lengths[np.searchsorted(seen, own), k] = -np.log2(n / (total + kinds)[own >> 6])
    return PpmModel(languages, seen, lengths, escape, shorter)


def fit(examples: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 2000) -> PpmModel:
    """Learns a tree for every language from about ``max_rows`` texts of it, drawn by a hash of the text.

    Rows without text or language teach nothing. The bound limits the cost of learning only.
    """
    rows = examples.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return compile_trees(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), ())
    share = F.element_at(F.create_map(*(
        F.lit(x) for name in languages for x in (name, int(1_000_000 * min(1, max_rows / sizes[name]))))), F.col(lang))
    place = F.element_at(F.create_map(*(F.lit(x) for k, name in enumerate(languages) for x in (name, k))), F.col(lang))
    drawn = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share).select(place.alias("k"), F.col(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, last, data, offsets in text_chunks(batch.column(1)):
                key = context_codes(data, offsets) + (np.repeat(owner[first:last], np.diff(offsets)) << 24)
                codes, n = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n.astype(np.int64))], ["code", "n"])

    table = drawn.mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code = table["code"].to_numpy()
    return compile_trees(code & (SYMBOLS**4 - 1), table["n"].to_numpy(), code >> 24, languages)


def identify(docs: DataFrame, model: PpmModel, text: str = "text") -> DataFrame:
    """The other columns of every row with ``lang_pred`` and ``score``, the language's share of the likelihood.

    Texts that are NULL or have no letter are ``und`` with score 0, as are all texts if no language was learnt.
    Of languages that tie, the first by name wins.
    """
    carried = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(getattr(model, f.name) for f in fields(model)))
    names = pa.array([*model.languages, UNKNOWN])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = PpmModel(*shared.value)
        index = frozen.index()
        for batch in batches:
            best = np.full(batch.num_rows, len(frozen.languages))
            score = np.zeros(batch.num_rows)
            for first, last, data, offsets in text_chunks(batch.column(len(carried))) if frozen.languages else ():
                bits = frozen.bits(data, offsets, index)
                best[first:last] = bits.argmin(1)
                score[first:last] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            letters = batch.column(len(carried) + 1).to_numpy(zero_copy_only=False)
            best[~letters], score[~letters] = len(frozen.languages), 0.0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(carried)], names.take(pa.array(best)), pa.array(score)],
                [*carried, "lang_pred", "score"])

    body = F.col(text).cast("string")
    has_letter: Column = F.coalesce(body.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    rows = docs.select(*carried, F.when(has_letter, body).alias("__text"), has_letter.alias("__letters"))
    added = StructType.fromDDL("lang_pred string, score double").fields
    return rows.mapInArrow(read, StructType(docs.select(*carried).schema.fields + added))
