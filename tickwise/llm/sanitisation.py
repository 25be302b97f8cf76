"""Finding and removing personal data, and the words that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern. Information theory adds what patterns
can't know: a word that stands near one person's data again and again, and hardly anywhere else, reveals that
person without the data. For a protected value ``e`` and a term ``t`` the disclosed share of the information
about ``e`` is::

    1 - log(P(e | t)) / log(P(e))

It is 1 if the term always points to the value, and 0 if it tells nothing. Terms at or above ``disclosure``
are treated like personal data wherever they occur. Only different surroundings count, for a term
and against it, so copies of one passage neither reveal nor hide anything.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.session import Workspace

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only start where no digit stands before it; saying so keeps long digit runs linear.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
TERMS_AT_ONCE = 100_000
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards, which takes linear time on long words too."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of the personal data that patterns find, in order."""
    found = [(s, 0, e) for s, e in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m.groups()):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _texts(docs: DataFrame, read: Callable[[str], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``read`` makes of each value of the column ``text``."""
    names = StructType.fromDDL(schema).names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for text in batch.column(0) if text.is_valid for row in read(text.as_py())]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names)

    return docs.select("text").mapInArrow(scan, schema)


def _letter(c: str) -> bool:
    """Whether a character can be part of a ``TERM``."""
    return c.isalnum() and not c.isdecimal()


def surrounding(text: str, start: int, end: int, near: int) -> tuple[str, str]:
    """The text up to ``near`` characters before and after a span, without words that this distance would cut."""
    first, last = max(0, start - near), min(len(text), end + near)
    while 0 < first < start and _letter(text[first - 1]) and _letter(text[first]):
        first += 1
    while end < last < len(text) and _letter(text[last - 1]) and _letter(text[last]):
        last -= 1
    return text[first:start], text[end:last]


def revealing_terms(docs: DataFrame, ws: Workspace, disclosure: float = 0.9, contexts: int = 3, near: int = 60) -> DataFrame:
    """The terms that disclose a protected value, from all texts of the column ``text``.

    A term is a whole word of three letters or more within ``near`` characters of the value. NULL and empty texts have none.
    It needs ``contexts``
    different surroundings with that value. Occurrences elsewhere in the corpus count against it, once for all
    texts that have the term in the same surroundings.
    """
    def digest(left: str, right: str) -> str:
        return hashlib.md5(f"{left}\0{right}".lower().encode()).hexdigest()

    def surroundings(text: str) -> Iterator[tuple[str, str, str]]:
        for start, _, end in pattern_spans(text):
            left, right = surrounding(text, start, end, near)
            around = digest(left, right)
            for term in {t.lower() for t in TERM.findall(f"{left} {right}")}:
                yield text[start:end].lower(), term, around

    seen = ws.write(_texts(docs, surroundings, "value string, term string, around string").distinct(), "surroundings")
    pairs = seen.groupBy("value", "term").agg(F.count("*").alias("n_pair")).where(F.col("n_pair") >= contexts)
    value = seen.groupBy("value").agg(F.countDistinct("around").alias("n_value"))
    n = max(docs.select(F.xxhash64("text")).distinct().count(), 2)
    alone = F.least(F.col("n_value") / n, F.lit(0.5))
    pairs = ws.write(pairs.join(value, "value").withColumn("alone", alone), "pairs")
    # In more surroundings than this, a term discloses none of its values, however many more there are.
    most = F.max(F.ceil(F.col("n_pair") / F.pow("alone", F.lit(1 - disclosure)))) + 1
    candidates = ws.write(pairs.groupBy("term").agg(most.alias("most")), "candidates")
    totals = None
    for terms in _groups(candidates):
        known = docs.sparkSession.sparkContext.broadcast(dict(terms))

        def places(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            """The different surroundings of each term, no more than rule it out."""
            found: dict[str, set[str]] = {}
            open_terms = set(known.value)
            for batch in batches:
                rows = []
                for text in (t.as_py() for t in batch.column(0) if t.is_valid):
                    present = open_terms.intersection(t.lower() for t in TERM.findall(text))
                    if not present:
                        continue
                    around: dict[str, str] = {}
                    for _, term, place in surroundings(text):
                        around[term] = min(place, around.get(term, place))
                    for m in TERM.finditer(text) if present - around.keys() else ():
                        if (term := m[0].lower()) in present and term not in around:
                            around[term] = digest(text[max(0, m.start() - near): m.start()], text[m.start(): m.end() + near])
                    for term in present:
                        places_of = found.setdefault(term, set())
                        if around[term] not in places_of:
                            places_of.add(around[term])
                            rows.append((term, around[term]))
                            if len(places_of) > known.value[term]:
                                open_terms.discard(term)
                                del found[term]
                columns = zip(*rows, strict=True) if rows else [[], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["term", "around"])

        part = docs.select("text").mapInArrow(places, "term string, around string").distinct()
        part = part.groupBy("term").agg(F.count("*").alias("n_term"))
        totals = part if totals is None else totals.unionByName(part)
    if totals is None:
        return candidates.select("term")
    given_term = F.least(F.col("n_pair") / F.col("n_term"), F.lit(1.0))
    share = 1 - F.log(given_term) / F.log("alone")
    return ws.write(pairs.join(totals, "term").where(share >= disclosure).select("term").distinct(), "terms")


def _groups(terms: DataFrame) -> Iterator[list[Row]]:
    """The rows of terms in groups of about ``TERMS_AT_ONCE``, each small enough for every task."""
    parts = -(-terms.count() // TERMS_AT_ONCE)
    for k in range(parts):
        yield terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == k).collect()


def mark(docs: DataFrame, terms: frozenset[str] | None, text: str = "text") -> DataFrame:
    """Adds the spans of patterns (``terms`` is None) or of terms to the column ``spans``."""
    known = docs.sparkSession.sparkContext.broadcast(terms)
    place = docs.columns.index(text)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(place):
                body = value.as_py() or ""
                spans = pattern_spans(body) if known.value is None else [
                    (m.start(), 4, m.end()) for m in TERM.finditer(body) if m[0].lower() in known.value]
                out.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)], [*batch.schema.names, "__new"])

    added = StructType.fromDDL("__new array<struct<start:int,kind:int,end:int>>").fields
    marked = docs.mapInArrow(read, StructType(docs.schema.fields + added))
    if "spans" not in docs.columns:
        return marked.withColumnRenamed("__new", "spans")
    return marked.withColumn("spans", F.array_sort(F.concat("spans", "__new"))).drop("__new")


def personal_spans(docs: DataFrame, text: str = "text", disclosure: float = 0.9) -> DataFrame:
    """Adds ``spans`` to every row: (start, kind, end) of personal data in code points, the end exclusive.

    ``kind`` is a position in ``KINDS``. A column ``spans`` of the input is replaced. NULL and empty texts have
    no spans; repeated rows get the same ones. Spans of different kinds may overlap.
    """
    ws = Workspace(docs.sparkSession)
    terms = revealing_terms(docs.select(F.col(text).cast("string").alias("text")), ws, disclosure)
    out = mark(docs.drop("spans"), None, text)
    for group in _groups(terms):
        out = mark(out, frozenset(r["term"] for r in group), text)
    return out


def span_text(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: F.Column, spans: F.Column) -> F.Column:
    """The text with every span generalised to its kind, such as ``<EMAIL>``; overlapping spans become one."""
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))
    walked = F.aggregate(spans, start, lambda a, s: F.struct(
        F.when(s["start"] < a["end"], a["done"]).otherwise(
            F.concat(a["done"], F.substring(text, a["end"] + 1, s["start"] - a["end"]), names[s["kind"]])).alias("done"),
        F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: F.concat(a["done"], F.substring(text, a["end"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(walked)
