"""Landed pages: raw endpoint responses turned into positional bars and candles.

A page's payload is a JSON array of bars; each bar is a positional array
(open time in epoch ms, open, high, low, close, volume, then fields that are
dropped).  Numbers may arrive as JSON strings or as bare JSON numbers.

Nothing is lost silently: ``page_faults`` lists every page that holds no bars because it is malformed, and every bar
that can't be used as it is.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tickwise.functions.numeric import parse_decimal
from tickwise.schema import PRICE_COLUMNS

PAGE_TYPE = StructType().add("reason", StringType()).add("bars", ArrayType(ArrayType(StringType())))
DECODED_PAGE = pa.struct([("reason", pa.string()), ("bars", pa.list_(pa.list_(pa.string())))])

# Pages decoded at once. A decoded page takes many times its text, so this bounds a task's memory.
PAGES_AT_ONCE = 16

# Why a page is rejected.
NOT_JSON = "not_json"
NOT_BARS = "not_bars"
# Why a bar is faulty, checked in this order.
BAD_TIME = "bad_time"
TRUNCATED = "truncated"
BAD_NUMBER = "bad_number"

# Escapes in JSON text: a whole surrogate pair, half of one (captured), or anything else.
ESCAPES = re.compile(r"\\(?:u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|(u[dD][89a-fA-F][0-9a-fA-F]{2})|.)", re.DOTALL)

# An epoch-millisecond integer written as text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def _no_constant(name):
    raise ValueError(f"{name} is no JSON number")


def _decode(payload):
    """The reason to reject a payload, or its bars."""
    try:
        # Numbers are kept as the literal text of the payload.
        bars = json.loads(payload, parse_float=str, parse_int=str, parse_constant=_no_constant)
    except (TypeError, ValueError, RecursionError):
        return NOT_JSON, None
    if any(escape[1] for escape in ESCAPES.finditer(payload)):
        return NOT_JSON, None
    if not isinstance(bars, list) or not all(isinstance(bar, list) for bar in bars):
        return NOT_BARS, None
    return None, [[_as_text(v) for v in bar] for bar in bars]


def _decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for payloads in batches:
        for first in range(0, len(payloads), PAGES_AT_ONCE):
            pages = [_decode(p) for p in payloads.slice(first, PAGES_AT_ONCE).to_pylist()]
            yield pa.array([dict(zip(DECODED_PAGE.names, page, strict=True)) for page in pages], DECODED_PAGE)


def decode_payload(payload: Column) -> Column:
    """JSON payload to its ``bars``, every field as its literal text, or the ``reason`` to reject it.

    ``from_json`` would rewrite number literals (``1.50`` as ``1.5``), so the
    decoding is an Arrow UDF. It hands over a few pages at a time, however many a batch holds. A payload is rejected if it
    is no JSON (``not_json``; half a surrogate pair is no text) or no array of arrays (``not_bars``).
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.arrow_udf(_decode_batches, PAGE_TYPE)(payload)


def payload_parse(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per bar of every sound page: ``page_id``, ``symbol``, 1-based ``pos``, ``fields`` and the columns ``keep``."""
    decoded = pages.select("page_id", "symbol", *keep, decode_payload(F.col("payload")).alias("_page"))
    return decoded.select(
        "page_id", "symbol", *keep, F.posexplode("_page.bars").alias("_pos", "fields")
    ).select("page_id", "symbol", (F.col("_pos") + 1).cast("int").alias("pos"), "fields", *keep)


MILLIS_OF_YEARS_1_TO_9999 = (-62_135_596_800_000, 253_402_300_799_999)


def epoch_millis_text(text: Column) -> Column:
    """Epoch-millisecond integer text to timestamp; NULL unless an integer that falls in the years 1 to 9999."""
    millis = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    return F.timestamp_millis(F.when(millis.between(*MILLIS_OF_YEARS_1_TO_9999), millis))


def candle_clean(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Names positions 1-6 as a candle and drops the other fields; removes no row.

    The open time is converted from epoch ms; prices stay text, NULL where the
    bar has fewer fields.
    """
    f = F.col("fields")
    return parsed.select(
        "page_id",
        "pos",
        epoch_millis_text(F.try_element_at(f, F.lit(1))).alias("timestamp"),
        *[F.try_element_at(f, F.lit(i + 2)).alias(c) for i, c in enumerate(PRICE_COLUMNS)],
        "symbol",
        *keep,
    )


def page_faults(pages: DataFrame) -> DataFrame:
    """One row for every rejected page (``pos`` 0, with its ``payload``) and every faulty bar (with its ``fields``).

    A bar is faulty if its time is no epoch in milliseconds (``bad_time``), if it has fewer than six fields
    (``truncated``) or if a price or the volume is no number (``bad_number``).
    """
    decoded = pages.select("page_id", "symbol", "payload", decode_payload(F.col("payload")).alias("_page"))
    rejected = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("array<string>").alias("fields")))
    bars = F.transform("_page.bars", lambda bar, i: F.struct(i.alias("pos"), bar.alias("fields")))
    rows = decoded.select("page_id", "symbol", F.col("_page.reason").alias("_rejected"), "payload",
                          F.inline(F.when(F.col("_page.reason").isNotNull(), rejected).otherwise(bars)))
    fields = F.col("fields")
    number = [parse_decimal(F.try_element_at(fields, F.lit(i))).isNull() for i in range(2, 7)]
    reason = (F.when(F.col("_rejected").isNotNull(), F.col("_rejected"))
              .when(epoch_millis_text(F.try_element_at(fields, F.lit(1))).isNull(), BAD_TIME)
              .when(F.size(fields) < 6, TRUNCATED)
              .when(number[0] | number[1] | number[2] | number[3] | number[4], BAD_NUMBER))
    return rows.select("page_id", (F.col("pos") + 1).cast("int").alias("pos"), "symbol", reason.alias("reason"),
                       F.when(F.col("pos") < 0, F.col("payload")).alias("payload"), "fields").where("reason IS NOT NULL")


def landed_bars(pages: DataFrame, interval: str = "1h") -> DataFrame:
    """Cleaned bars of the pages of one interval with a usable open time.

    Keeps ``fetched_at`` and ``page_id`` so that a version can be chosen
    when several pages hold the same key.
    """
    wanted = pages.where(F.col("interval") == interval)
    return candle_clean(payload_parse(wanted, ["fetched_at"]), ["fetched_at"]).where(F.col("timestamp").isNotNull())


def freshest(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, timestamp): the latest ``fetched_at``, then the highest ``page_id`` and position.

    A hash aggregate, so repeated pages collapse map-side before the shuffle.
    """
    pick = F.max_by(F.struct(*PRICE_COLUMNS), F.struct("fetched_at", "page_id", "pos")).alias("_b")
    return bars.groupBy("symbol", "timestamp").agg(pick).select(
        "timestamp", *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS], "symbol"
    )


def earliest_page(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, timestamp): the first to arrive, by ``page_id`` and position."""
    pick = F.min_by(F.struct(*PRICE_COLUMNS, "page_id"), F.struct("page_id", "pos")).alias("_b")
    return bars.groupBy("symbol", "timestamp").agg(pick).select(
        "timestamp", *[F.col(f"_b.{c}").alias(c) for c in PRICE_COLUMNS], "symbol",
        F.col("_b.page_id").alias("page_id"),
    )
