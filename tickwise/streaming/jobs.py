"""Streaming jobs over the landed pages of a table root.

A job called again with the same ``run`` continues from its checkpoint and reads only new pages. Without
``run``, each call starts a stream of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.operators.frame import strategy_frame
from tickwise.operators.ledger import DEFAULT_CAPITAL, positions
from tickwise.operators.strategy import entry_signals
from tickwise.plans.common import bronze
from tickwise.schema import SYMBOL, TIMESTAMP
from tickwise.session import Workspace
from tickwise.sources.tables import table_path
from tickwise.streaming import alerts as sa
from tickwise.streaming import ingest as si
from tickwise.streaming import state as st


def stream_ingest(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Streams the landed pages into the candle table; returns the rows added."""
    ws = Workspace(spark, run=run)
    out = ws.path("stream_added")
    si.stream_ingest(spark, table_path(root, "landed_pages"), bronze(spark, root), out, ws.path("_checkpoint"))
    return si.added_rows(spark, out)


def stream_load_summary(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Running per-symbol page and bar counts of the landed page stream."""
    ws = Workspace(spark, run=run)
    state = ws.path("summary_state")
    si.stream_load_summary(spark, table_path(root, "landed_pages"), state, ws.path("_checkpoint"))
    return si.load_summary_of_state(spark, state)


LIVE_SIGNALS = (StructType().add(SYMBOL, "string").add(TIMESTAMP, "timestamp").add("close", "double").add("regime", "integer")
                .add("candidate", "integer").add("position", "integer"))
ENTRY_ALERTS = (StructType().add(SYMBOL, "string").add(TIMESTAMP, "timestamp").add("alert_page_id", "long").add("close", "double")
                .add("candidate", "integer"))


def live_signals(spark: SparkSession, root: str, run: str | None = None, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    """Signals and positions kept current for every bar the stream adds.

    Each micro-batch continues the symbols it touches from their stored state (see ``tickwise.streaming.state``). A bar
    that arrives late has its symbol rebuilt from all of its bars, and the signals of all its added bars are replaced.
    """
    ws = Workspace(spark, run=run)
    out, states, signals = ws.path("stream_added"), ws.path("states"), ws.path("live_signals")
    stored = bronze(spark, root)

    def refresh(added_now: DataFrame, batch_id: int) -> None:
        def added(symbols: DataFrame) -> DataFrame:
            return sa.typed_bars(sa.added_until(spark, out, batch_id).join(symbols, SYMBOL, "left_semi"))

        new = sa.typed_bars(added_now)
        known = st.known_states(spark, states, new, batch_id)
        series = st.live_series(known, new, lambda symbols: sa.stored_bars(stored, symbols).unionByName(added(symbols)))
        bars = st.live_indicators(series, st.SERIES).checkpoint()
        judged = live_positions(bars, known, capital).checkpoint()
        # A symbol that goes on has signals for its new bars; a rebuilt one for all bars ever added.
        rebuilt = known.where(F.col(st.SINCE).isNull()).select(SYMBOL)
        keys = new.select(SYMBOL, TIMESTAMP).unionByName(added(rebuilt).select(SYMBOL, TIMESTAMP)).distinct()
        st.write_batch(judged.join(keys, [SYMBOL, TIMESTAMP], "left_semi").select(*LIVE_SIGNALS.names), signals, batch_id)
        held = judged.groupBy(SYMBOL).agg(F.max_by(F.struct("position", "entry_price", "entry_ts"), TIMESTAMP).alias("_held"))
        st.write_batch(st.states_after(bars, held.select(SYMBOL, "_held.*")), states, batch_id)

    si.stream_ingest(spark, table_path(root, "landed_pages"), stored, out, ws.path("_checkpoint"), on_batch=refresh)
    return st.latest_versions(spark, signals, LIVE_SIGNALS, [SYMBOL, TIMESTAMP])


def live_positions(bars: DataFrame, known: DataFrame, capital: float) -> DataFrame:
    """Regime, candidate and position of the bars that no earlier batch judged.

    An open position is carried on as one bar that opens it again, at its own time and price.
    """
    signals = entry_signals(strategy_frame(bars, keys=st.SERIES)).select(*st.SERIES, TIMESTAMP, "close", "regime", "candidate")
    is_new = F.col(st.SINCE).isNull() | (F.col(TIMESTAMP) > F.col(st.SINCE))
    side = F.col("position")
    opened = known.where(side != 0).select(*st.SERIES, F.col("entry_ts").alias(TIMESTAMP), F.col("entry_price").alias("close"),
                                           side.alias("regime"), side.alias("candidate"))
    return positions(signals.where(is_new).unionByName(opened), capital, st.SERIES).where(is_new)


def entry_alerts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Alerts for streamed bars that are entry candidates when their page arrives."""
    ws = Workspace(spark, run=run)
    alerts = ws.path("entry_alerts")
    sa.entry_alert_stream(spark, table_path(root, "landed_pages"), bronze(spark, root), ws.path("stream_added"), alerts,
                          ws.path("states"), ws.path("_checkpoint"))
    return st.latest_versions(spark, alerts, ENTRY_ALERTS, [SYMBOL, TIMESTAMP])
