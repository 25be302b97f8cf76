"""Line-first cleaning: judge every line, drop the failing ones, reject texts that lose too much.

Web text mixes prose with menus, notices and decoration. Rules on whole texts either keep the junk or
lose the prose around it, so each line is judged alone:

* punctuation: prose has a sentence mark somewhere, and its words aren't decorated with symbols or with
  runs of exclamation marks;
* navigation: menus and tables separate their entries by bars, arrows or bullets;
* boilerplate: notices such as cookie banners and copyright lines, which have a typical phrase in every 20 words or more.

A text stays if the lines that pass hold at least ``min_kept_percent`` of its words. Two rules on the
whole text come first: it needs ``min_words`` words, and at most ``max_repeat_percent`` of them may lie
in repeated three-word windows. Only DataFrame expressions are used, without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm import text_stats as ts

#: Marks that end a sentence, in Latin, Chinese, Indic, Arabic, Armenian, Ethiopic, Khmer, Burmese and Tibetan script.
SENTENCE_MARK = r"[.!?…。！？｡।॥؟۔։።፧។။།]"
SEPARATORS = "|»•·›→"
#: Phrases of notices and page furniture.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|cookie policy|accept cookies|enable javascript|terms of (use|service)"
    r"|privacy policy|sign up|log in|click here|subscribe|newsletter|skip to content|back to top"
    r"|share this|read more|powered by)\b"
)
RULE_COLUMNS = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: it passes the punctuation, navigation and boilerplate rules."""
    n = F.size(F.split(F.btrim(line, F.lit(ts.WHITE_SPACE)), ts.WORD_BREAK))
    prose = line.rlike(SENTENCE_MARK) & (ts.count_of(line, ts.SYMBOLS) * 10 <= n) & (
        (F.size(F.split(line, "!!")) - 1) * 10 <= n)
    menu = ts.count_of(line, SEPARATORS) * 5 > n
    notice = F.regexp_count(line, F.lit(BOILERPLATE)) * 20 >= n
    return prose & ~menu & ~(line.rlike(BOILERPLATE) & notice)


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
                min_kept_percent: int = 50) -> DataFrame:
    """Adds the statistics, the cleaned text and the verdict to every row.

    Added columns (they replace columns of the same name): ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``n_clean_words``, ``clean_text`` (the passing
    lines) and ``kept``. NULL, empty and blank texts have no words, fail the base rules and keep an empty
    clean text. Repeated rows are judged alike.
    """
    own = "__words", "__lines", "__clean"
    body = F.col(text)

    def count(array: str | Column) -> Column:
        return F.size(array).cast("long")

    out = docs.withColumns({"__words": ts.words(body), "__lines": ts.lines(body)})
    out = ts.with_repeated_words(out, "n_repeat_words", "__words")
    out = out.withColumn("__clean", F.filter("__lines", line_passes))
    out = out.withColumns({
        "n_words": count("__words"),
        "word_chars": F.length(F.coalesce(body, F.lit(""))).cast("long") - ts.count_of(body, ts.WHITE_SPACE),
        "n_symbols": ts.count_of(body, ts.SYMBOLS),
        "n_dup_lines": count("__lines") - count(F.array_distinct("__lines")),
        "clean_text": F.array_join("__clean", "\n"),
    })
    out = out.withColumn("n_clean_words", count(ts.words(F.col("clean_text"))))
    out = out.withColumn("base_failed", (F.col("n_words") < min_words)
                         | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    kept = ~F.col("base_failed") & (100 * F.col("n_clean_words") >= min_kept_percent * F.col("n_words"))
    return out.withColumn("kept", kept).drop(*own)
