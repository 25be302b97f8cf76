"""Mixing sources to target sizes by balanced sampling with the cube method.

Each source gets a target number of words. Every document is taken as often as the target needs in whole
numbers, and once more with the fraction that is left. The cube method turns these fractions into yes or
no: three undecided documents at a time, it moves their fractions along the direction that changes neither
the number of documents nor the number of words, until one of them is decided. Only two documents of a
block can stay undecided. Blocks hold a bounded number of documents, whatever the source's size; what they
leave undecided is balanced again in fewer blocks, until one block a source is left. There the last two
are decided by the smaller error in words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructType

from tickwise.llm.text_stats import words
from tickwise.session import Workspace

WEIGHTS = (5, 2, 1)
BLOCK_ROWS = 5000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, percent: int = 150,
                   most_repeats: int = 2) -> DataFrame:
    """One row for each source: ``source``, ``source_rank``, ``n_docs``, ``source_size`` and ``target``.

    Sources take the weights in turn, ordered by code point with NULL last, and share ``percent`` per cent
    of all words by weight. No target exceeds ``most_repeats`` times the source's size; what is cut off is
    shared anew. That ends where every source gets the smaller of its limit and one common level times its
    weight, so the level is found from running sums over the sources ordered by limit per weight.
    """
    total = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    ranked = total.withColumn("source_rank", F.row_number().over(
        everything.orderBy(F.col("source").isNull(), "source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_rank") - 1) % len(weights) + 1)
    ranked = ranked.withColumns({"weight": weight, "limit": F.col("source_size") * most_repeats})
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "source_rank")
    ranked = ranked.withColumns({
        "before": F.sum("limit").over(by_limit) - F.col("limit"),
        "open": F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight"),
        "share": F.sum("source_size").over(everything) * percent / 100})
    level = (F.col("share") - F.col("before")) / F.col("open")
    # The level only falls while sources are at their limit; the first source below its limit sets it.
    common = F.min(F.when(level * F.col("weight") <= F.col("limit"), F.struct(
        (F.col("limit") / F.col("weight")).alias("at"), F.col("source_rank"), level.alias("level")))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.coalesce(common["level"] * F.col("weight"), F.col("limit")))
    return ranked.select("source", "source_rank", "n_docs", "source_size", target.cast("double").alias("target"))


def balance(size: np.ndarray, chance: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Decides the chances of one block, keeping the expected number of documents and of words.

    Up to two stay undecided; with ``land`` they are decided by the smallest error in words, then in
    documents. Large documents come first, so that small ones are left to the end.
    """
    p = chance.astype(float).copy()
    waiting = [int(i) for i in np.lexsort((np.arange(len(p)), size))]  # taken from the end
    waiting = [i for i in waiting if 0 < p[i] < 1]
    draw = iter(np.random.default_rng(seed).random(len(waiting) + 1))
    active: list[int] = []
    while True:
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        a, b, c = (float(size[i]) for i in active)
        move = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        ahead = min((1 - p[i] if m > 0 else p[i]) / abs(m) for i, m in zip(active, move, strict=True) if m)
        back = min((p[i] if m > 0 else 1 - p[i]) / abs(m) for i, m in zip(active, move, strict=True) if m)
        step = ahead if next(draw) * (ahead + back) < back else -back
        for i, m in zip(active, move, strict=True):
            p[i] += step * m
            p[i] = 0.0 if p[i] < 1e-9 else 1.0 if p[i] > 1 - 1e-9 else p[i]
        active = [i for i in active if 0 < p[i] < 1]
    if land and active:
        options = [[k >> j & 1 for j in range(len(active))] for k in range(1 << len(active))]
        now = p[active]
        best = min(options, key=lambda o: (abs(float(np.dot(o - now, size[active]))), abs(sum(o) - now.sum()), o))
        p[active] = best
        # In a small block one large document can be a large error; exchange single decisions while that helps.
        for _ in range(8):
            error = float(np.dot(p - chance, size))
            after = np.abs(error + size * (1 - 2 * p))
            after[(chance <= 0) | (chance >= 1)] = np.inf
            i = int(after.argmin())
            if not after[i] < abs(error):
                break
            p[i] = 1 - p[i]
    return p


def mix_sources(docs: DataFrame, keep: list[str], text: str = "text", source: str = "source",
                order: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, percent: int = 150,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The columns ``keep`` of every document with ``size``, ``source_size``, ``target`` and ``taken``.

    Columns of these four names in ``keep`` are replaced.

    ``taken`` is the number of words that the mix takes from the document: its size times 0, 1 or 2. A
    NULL source is a source of its own; NULL, empty and blank texts have size 0 and take nothing. Blocks
    are drawn by a hash of ``order`` and the size, so the same rows give the same mix in any file layout;
    repeated rows may be taken a different number of times.
    """
    ws = Workspace(docs.sparkSession)
    sizes = ws.write(docs.select(
        F.struct(*keep).alias("kept"), F.col(source).cast("string").alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
        F.xxhash64(F.col(order), F.size(words(F.col(text)))).alias("draw")), "sizes")
    targets = ws.write(source_targets(sizes, weights, percent), "targets")
    rate = F.when(F.col("t.source_size") > 0, F.col("target") / F.col("t.source_size")).otherwise(F.lit(0.0))
    rows = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("kept", "size", "draw", "source_rank", "n_docs", "source_size", "target",
                    F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("chance")))
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    schema = StructType(rows.schema.fields)

    def decide(land_at: int):
        def block(table: pa.Table) -> pa.Table:
            table = table.sort_by([("draw", "ascending"), ("size", "ascending")])
            seed = int(table["draw"][0].as_py()) & 0x7FFFFFFF
            last = table["n_docs"][0].as_py() <= land_at
            p = balance(table["size"].to_numpy(), table["chance"].to_numpy(), seed, last)
            return (table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(p))
                    .select(schema.names))
        return block

    done, round_no, reach = [], 0, block_rows
    while True:
        # Each block leaves two documents at most, so a round divides their number by half a block.
        blocks = F.ceil(F.col("n_docs") / reach)
        split = rows.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(round_no)), blocks))
        decided = ws.write(split.groupBy("source_rank", "block").applyInArrow(decide(reach), schema), f"round_{round_no}")
        open_ = F.col("chance").between(1e-12, 1 - 1e-12)
        done.append(decided.where(~open_))
        if most <= reach:
            break
        rows, round_no, reach = decided.where(open_), round_no + 1, reach * block_rows // 4
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    taken = (F.col("size") * (F.col("whole") + F.round("chance").cast("long"))).cast("long")
    added = ["size", "source_size", "target", "taken"]
    kept = [F.col("kept")[name].alias(name) for name in keep if name.lower() not in added]
    return out.select(*kept, *added[:3], taken.alias("taken"))
