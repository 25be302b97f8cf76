"""Fixed-size summaries of 64-bit hashes that every task may hold.

A summary has ``2**bits`` cells, however large the corpus is, which bounds what reaches the driver and
what is broadcast. Summaries only save work: callers stay exact when two hashes share a cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cells(df: DataFrame, words: int) -> np.ndarray:
    """Rows (word, value), one for each word that isn't 0, as an array of 64-bit words."""
    table = df.toArrow()
    out = np.zeros(words, dtype=np.uint64)
    out[table["word"].to_numpy()] = table["value"].to_numpy().view(np.uint64)
    return out


def membership(hashes: DataFrame, column: str, bits: int = 25) -> np.ndarray:
    """A bit for every cell that holds one of the hashes (4 MiB for 25 bits)."""
    cell = F.shiftrightunsigned(F.col(column), 64 - bits)
    rows = (hashes.where(F.col(column).isNotNull())
            .select(F.shiftrightunsigned(cell, 6).alias("word"), F.expr("1L").alias("one"),
                    (cell % 64).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.col("one"), F.col("bit"))).alias("value")))
    return _cells(rows, 1 << (bits - 6))


def is_member(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the summary; hashes that are in it always are."""
    cell = hashes >> np.uint64(64 - 6 - (len(cells).bit_length() - 1))
    return (cells[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) != 0


def levels(counts: DataFrame, cell: str, count: str, bits: int = 24) -> np.ndarray:
    """The bit length of each cell's summed count, one byte a cell (16 MiB for 24 bits)."""
    total = counts.groupBy(cell).agg(F.sum(count).alias("n"))
    level = F.ceil(F.log2(F.col("n") + 1)).cast("long")
    rows = (total.select(F.shiftright(F.col(cell), 3).alias("word"), level.alias("level"),
                         (F.col(cell) % 8 * 8).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.col("level"), F.col("bit"))).alias("value")))
    return _cells(rows, 1 << (bits - 3)).view(np.uint8)


def totals(counts: DataFrame, cell: str, count: str, bits: int) -> np.ndarray:
    """The summed count of every cell (8 bytes a cell)."""
    total = counts.groupBy(F.col(cell).alias("word")).agg(F.sum(count).alias("value"))
    return _cells(total, 1 << bits).view(np.int64)
