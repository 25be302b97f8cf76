"""Column expressions that measure a text: words, characters, repeats.

Everything here is a plain Spark expression, so the statistics stay inside the JVM and cost no
shuffle. Words are runs of characters other than ASCII white space. A NULL text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))


def lines(text: Column) -> Column:
    """The lines that hold at least one word, in order."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def window_hashes(word: Column) -> Column:
    """A 64-bit hash of every window of three consecutive words."""
    return F.when(F.size(word) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(word) - 3, F.lit(0))),
                    lambda i: F.xxhash64(word[i], word[i + 1], word[i + 2])))


def with_repeated_words(df: DataFrame, name: str, word: str) -> DataFrame:
    """Adds how many words of array column ``word`` lie in a three-word window found twice or more.

    Only texts with a repeated window pay for the second step: their windows are sorted with their
    positions, equal neighbours are repeats, and each repeat adds the words not covered before it.
    """
    grams, placed, starts = f"__{name}_grams", f"__{name}_placed", f"__{name}_starts"
    df = df.withColumn(grams, window_hashes(F.col(word)))
    pairs = F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))
    df = df.withColumn(placed, F.when(F.size(F.array_distinct(grams)) < F.size(grams), F.sort_array(pairs)))

    def g(i: Column) -> Column:
        return F.get(F.col(placed), i)["g"]

    again = F.filter(placed, lambda x, i: F.coalesce(x["g"] == g(i - 1), F.lit(False))
                     | F.coalesce(x["g"] == g(i + 1), F.lit(False)))
    df = df.withColumn(starts, F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n"), (i + 3).alias("end")),
        lambda a: a["n"])
    return df.withColumn(name, F.coalesce(covered, F.lit(0)).cast("long")).drop(grams, placed, starts)
