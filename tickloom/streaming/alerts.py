"""Streaming alerts for per-ticker volatility regime changes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tickloom.config import DEFAULTS, StrategyConfig
from tickloom.functions.signals import RISK_OFF, RISK_ON
from tickloom.operators.cleaning import bar_rejection_reason
from tickloom.streaming.core import RAW_BARS, create_stream_writer

_REGIME_CHANGE_SCHEMA = "ticker string, day int, regime string, vol_21d double"
_ALERT_SCHEMA = "ticker string, date date, regime string, vol_21d double"
_STATE_SCHEMA = "last_day int, closes array<double>, risk_off boolean"


class RegimeAlertStream:
    """Appends an alert whenever the regime changes between consecutive accepted bars.

    A bar is accepted if it is valid and dated after all previously received bars for its ticker.
    Duplicate and late bars are ignored, so alerts are never retracted. Per-ticker state holds the
    latest date, the current regime and one volatility window of closing prices.
    """

    feeds = (RAW_BARS,)
    tables = ()

    def __init__(
        self, spark: SparkSession, base_path: str, config: StrategyConfig = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = base_path
        self.config = config

    def start(self, raw_bars: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume from its checkpoint."""
        valid_close = F.when(bar_rejection_reason().isNull(), F.col("close")).alias(
            "close"
        )
        detect_changes = partial(
            _detect_regime_changes,
            self.config.vol_lookback,
            self.config.vol_regime_threshold,
        )
        bars = raw_bars.select(
            "ticker", "ingest_seq", F.unix_date("date").alias("day"), valid_close
        )
        alerts = (
            bars.mapInArrow(_prefilter_late_bars, bars.schema)
            .groupBy("ticker")
            .applyInPandasWithState(
                detect_changes,
                _REGIME_CHANGE_SCHEMA,
                _STATE_SCHEMA,
                "append",
                "NoTimeout",
            )
            .select(
                "ticker",
                F.date_from_unix_date("day").alias("date"),
                "regime",
                "vol_21d",
            )
        )
        writer = create_stream_writer(alerts, self.folder, every)
        return writer.format("parquet").start(f"{self.folder}/alerts")

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.spark.read.schema(_ALERT_SCHEMA).parquet(f"{self.folder}/alerts")


def _detect_regime_changes(
    lookback: int,
    threshold: float,
    key: tuple[str],
    chunks: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    last_day, prev_closes, was_risk_off = (
        state.get if state.exists else (-np.inf, [], False)
    )
    bar_columns = [np.empty(0, np.int64)] * 3
    for chunk in chunks:
        chunk_columns = (
            chunk[name].to_numpy() for name in ("ingest_seq", "day", "close")
        )
        bar_columns = list(map(np.append, bar_columns, chunk_columns))
        in_order_indices = _get_in_order_indices(
            np.zeros_like(bar_columns[0]), *bar_columns[:2]
        )
        bar_columns = [column[in_order_indices] for column in bar_columns]
    _, days, new_closes = bar_columns
    accepted_mask = (days > last_day) & ~np.isnan(new_closes)

    closes = np.append(prev_closes, new_closes[accepted_mask])
    returns = closes[1:] / closes[:-1] - 1
    risk_off = np.array([was_risk_off])
    if len(returns) >= lookback:
        volatility = sliding_window_view(returns, lookback).std(axis=1, ddof=1)
        risk_off = np.append(risk_off, volatility > threshold)
        regime_changed = risk_off[1:] != risk_off[:-1]
        if regime_changed.any():
            yield pd.DataFrame(
                {
                    "ticker": key[0],
                    "day": days[accepted_mask][-len(volatility) :][regime_changed],
                    "regime": np.where(risk_off[1:][regime_changed], RISK_OFF, RISK_ON),
                    "vol_21d": volatility[regime_changed],
                }
            )
    state.update(
        (int(max(last_day, days[-1])), closes[-lookback:].tolist(), bool(risk_off[-1]))
    )


def _prefilter_late_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bars in batches:
        ticker_ids = (
            bars["ticker"]
            .dictionary_encode("encode")
            .indices.to_numpy()
            .astype(np.int64)
        )
        order_cols = (
            bars[name].to_numpy(zero_copy_only=False) for name in ("ingest_seq", "day")
        )
        yield bars.take(_get_in_order_indices(ticker_ids, *order_cols))


def _get_in_order_indices(
    ticker_ids: np.ndarray, ingest_seqs: np.ndarray, days: np.ndarray
) -> np.ndarray:
    """Return the indices of rows dated after all previously received rows for the same ticker.

    Indices are ordered by ticker, then by arrival. A row rejected within a subset is also rejected
    in the full dataset, so this filter runs before the shuffle and again after each of a ticker's
    chunks, retaining at most one row per date in memory.
    """
    sort_indices = np.lexsort((ingest_seqs, ticker_ids))
    # Offset each ticker's days above the previous ticker's so one running maximum covers them all.
    cumulative_max = np.maximum.accumulate(((ticker_ids << 32) + days)[sort_indices])
    return sort_indices[np.diff(cumulative_max, prepend=-np.inf) > 0]
