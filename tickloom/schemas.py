"""Schema definitions for the input feeds and stage outputs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(
    data_type: DataType, *names: str, nullable: bool = True
) -> list[StructField]:
    return [StructField(name, data_type, nullable) for name in names]


def _double_fields(*names: str) -> list[StructField]:
    return _fields(DoubleType(), *names)


def _string_fields(*names: str, nullable: bool = True) -> list[StructField]:
    return _fields(StringType(), *names, nullable=nullable)


TICKER = StructField("ticker", StringType(), nullable=False)
DATE = StructField("date", DateType())
INGEST_SEQ = StructField("ingest_seq", LongType())
LOADED_AT = StructField("loaded_at", TimestampType())
RESPONSE_ID = StructField("response_id", LongType())
ELEMENT_NO = StructField("element_no", IntegerType())
PAGE_NO = StructField("page_no", IntegerType())

DAY_KEY = ["ticker", "date"]
BAR_VALUES = ["open", "high", "low", "close", "volume"]
SIGNALS = ["alpha_trend", "alpha_reversion", "alpha_sentiment"]
TARGET_VALUES = ["close", "ret_1d", "target_weight_raw", "exec_cost_bps"]
LEDGER_VALUES = ["nav", "position_weight", "turnover", "trade_cost", "strategy_ret_1d"]

# Stored API responses, and the elements of the `results` array in their JSON bodies.
BAR_RESPONSES = StructType([RESPONSE_ID, TICKER, *_string_fields("body")])
NEWS_PAGES = StructType([RESPONSE_ID, TICKER, PAGE_NO, *_string_fields("body")])
BAR_ELEMENT = StructType(_double_fields("t", "o", "h", "l", "c", "v"))
NEWS_ELEMENT = StructType(
    _string_fields("id", "published_utc", "title", "description", "article_url")
)

# Stage outputs.
SPECS = StructType(
    [TICKER, *_fields(DateType(), "start", "end"), *_string_fields("objective")]
)
BARS = StructType([TICKER, DATE, *_double_fields(*BAR_VALUES)])
INGESTED_BARS = StructType([RESPONSE_ID, ELEMENT_NO, *BARS])
ARTICLES = StructType(
    [
        TICKER,
        DATE,
        StructField("published_utc", TimestampType()),
        *_string_fields("title", nullable=False),
        *_string_fields("description"),
        *_string_fields("article_url", nullable=False),
        *_string_fields("id"),
    ]
)
SENTIMENT = StructType(
    [*_string_fields("sentiment_label"), *_double_fields("sentiment_score")]
)
CLEAN_NEWS = StructType([INGEST_SEQ, *ARTICLES])
SCORED_NEWS = StructType([*CLEAN_NEWS, *SENTIMENT])
_DAILY_SENTIMENT_FIELDS = [
    *_double_fields("sent_mean", "sent_sum"),
    StructField("sent_count", LongType()),
]
DAILY_SENTIMENT = StructType([TICKER, DATE, *_DAILY_SENTIMENT_FIELDS])
PANEL = StructType(
    [
        *BARS,
        *_double_fields("ret_1d", "logret_1d", "fwd_ret_5d", "dollar_volume"),
        *_double_fields("adv_shares_20d", "adv_dollars_20d", "vol_21d", "hl_range"),
    ]
)
FEATURES = StructType([*PANEL, *_DAILY_SENTIMENT_FIELDS])
ALPHA_REPORT = StructType(
    [
        TICKER,
        DATE,
        *_double_fields(*SIGNALS),
        *_string_fields("regime"),
        *_double_fields("alpha_combined"),
    ]
)
LIVE_TARGETS = StructType(
    [
        TICKER,
        DATE,
        *_double_fields("close"),
        *_string_fields("regime"),
        *_double_fields("alpha_combined"),
        StructField("liquidity_ok", LongType()),
        *_double_fields("target_weight_raw", "exec_cost_bps"),
    ]
)
TARGETS = StructType([*LIVE_TARGETS, *_double_fields("ret_1d", *SIGNALS)])
LEDGER = StructType(
    [INGEST_SEQ, TICKER, DATE, *_double_fields(*TARGET_VALUES, *LEDGER_VALUES)]
)

# Input tables.
RAW_BARS = StructType([INGEST_SEQ, *BARS, LOADED_AT])
RAW_NEWS = StructType([INGEST_SEQ, TICKER, *NEWS_ELEMENT, LOADED_AT])
TARGET_FEED = StructType([INGEST_SEQ, TICKER, DATE, *_double_fields(*TARGET_VALUES)])
NEWS_LABELS = StructType(_string_fields("id", "label"))
SENTIMENT_TERMS = StructType(
    [*_string_fields("term"), StructField("weight", IntegerType())]
)
RUN_SCOPES = StructType(
    [
        TICKER,
        *_fields(DateType(), "start_date", "end_date"),
        *_string_fields("objective"),
    ]
)
SWEPT_PARAMETERS = StructType(
    [
        *_fields(
            IntegerType(), "vol_lookback", "mom_lookback", "rev_lookback", "z_window"
        ),
        *_double_fields(
            "vol_regime_threshold", "max_position", "min_adv_dollars", "vol_target"
        ),
        *_double_fields("base_cost_bps", "slip_bps"),
        *_string_fields("rebalance_freq"),
        *_double_fields("initial_capital", "max_turnover"),
    ]
)
STRATEGY_CONFIGS = StructType([StructField("config_id", LongType()), *SWEPT_PARAMETERS])
STRATEGY_CONFIG = StructType(
    [
        *SWEPT_PARAMETERS,
        *_fields(ArrayType(DoubleType()), "risk_on_weights", "risk_off_weights"),
        *_double_fields("signal_limit", "stress_slip_bps", "stress_volatility"),
        *_fields(IntegerType(), "forward_horizon", "volume_lookback", "sharpe_window"),
    ]
)
