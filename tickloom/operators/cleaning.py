"""Cleaning of raw bars and raw news.

Both feeds are deduplicated before they are validated. A live run would have acted on the first
record for a key, so if that record is invalid the key is dropped even if a valid duplicate follows.

``sifted`` enables the Bloom filter optimisation described in ``deduplicate_keep_first``. It affects
only the query plan, and suits jobs that write the rows out.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom import schemas
from tickloom.functions.calendar import parse_instant, utc_date
from tickloom.functions.numeric import is_number
from tickloom.operators.copies import get_ingest_order_columns, deduplicate_keep_first
from tickloom.operators.scopes import Scopes, filter_by_scopes
from tickloom.runtime import sort_with_sized_partitions
from tickloom.schemas import BAR_VALUES, DAY_KEY


def sort_by_ticker_and_time(df: DataFrame) -> DataFrame:
    """Sort output by ticker, date and ingest order. A large ticker spans consecutive files."""
    return sort_with_sized_partitions(df, *DAY_KEY, *get_ingest_order_columns(df))


def bar_rejection_reason() -> Column:
    """Return the first validation rule that a bar's values fail, or null for a valid bar."""
    is_complete = functools.reduce(
        operator.and_, (is_number(F.col(name)) for name in BAR_VALUES)
    )
    return (
        F.when(~is_complete, "missing_field")
        .when(F.col("close") <= 0, "bad_close")
        .when(F.col("volume") < 0, "negative_volume")
    )


def dedup_bars(bars: DataFrame, sifted: bool = False) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the first record."""
    return deduplicate_keep_first(bars, DAY_KEY, sifted)


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a date, all five OHLCV values, a positive close and non-negative volume."""
    return bars.filter(F.col("date").isNotNull() & bar_rejection_reason().isNull())


def clean_market(raw_bars: DataFrame, sifted: bool = False) -> DataFrame:
    """Return the first bar for each ticker and date, dropping it if it is invalid."""
    return filter_valid_bars(dedup_bars(raw_bars, sifted)).select(*schemas.BARS.names)


def parse_news_dates(news: DataFrame) -> DataFrame:
    """Parse ``published_utc`` as a timestamp and add its UTC ``date``; null if unparseable."""
    if "published_utc" not in news.columns:
        return news.withColumn("date", F.lit(None).cast("date"))
    if isinstance(news.schema["published_utc"].dataType, StringType):
        news = news.withColumn("published_utc", parse_instant(F.col("published_utc")))
    return news.withColumn("date", utc_date(F.col("published_utc")))


def normalise_missing_text(news: DataFrame) -> DataFrame:
    """Normalise missing values: empty string for title and URL, null for id and description."""
    empty = F.lit("")
    exprs = {name: F.coalesce(name, empty) for name in ("title", "article_url")}
    exprs |= {name: F.nullif(F.col(name), empty) for name in ("id", "description")}
    return news.withColumns(
        {name: exprs[name] for name in news.columns if name in exprs}
    )


def get_article_key_columns(news: DataFrame) -> list[str]:
    """Return the article key: ticker and id, else ticker and URL; empty without either column."""
    return next(
        (["ticker", name] for name in ("id", "article_url") if name in news.columns), []
    )


def dedup_news(news: DataFrame, sifted: bool = False) -> DataFrame:
    """Keep the first record per ticker and article, or all rows if the feed has no article key."""
    key_cols = get_article_key_columns(news)
    return deduplicate_keep_first(news, key_cols, sifted) if key_cols else news


def project_news(news: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop undated articles and select the available article columns plus those in ``keep``."""
    article_cols = [name for name in schemas.CLEAN_NEWS.names if name in news.columns]
    return news.filter(F.col("date").isNotNull()).select(*article_cols, *keep)


def normalise_news(raw_news: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps: normalise missing text and parse dates."""
    return parse_news_dates(normalise_missing_text(raw_news))


def clean_news(
    raw_news: DataFrame, keep: Sequence[str] = (), sifted: bool = False
) -> DataFrame:
    """Return the first record per ticker and article, dropping it if its timestamp is invalid."""
    return project_news(dedup_news(normalise_news(raw_news), sifted), keep)


def clean_scoped_bars(
    raw_bars: DataFrame, scopes: DataFrame | None, sifted: bool = False
) -> DataFrame:
    """Return clean bars, filtered to ``scopes`` if given."""
    return clean_market(
        raw_bars if scopes is None else filter_by_scopes(raw_bars, scopes), sifted
    )


def clean_scoped_news(
    raw_news: DataFrame, scopes: DataFrame | None, sifted: bool = False
) -> DataFrame:
    """Return clean articles, filtered to ``scopes`` if given.

    Duplicates of an article may have different dates, so the date filter runs after cleaning.
    """
    if scopes is None:
        return clean_news(raw_news, sifted=sifted)
    scope_filter = Scopes(scopes)
    return scope_filter.days_of(
        clean_news(scope_filter.tickers_of(raw_news), sifted=sifted)
    )
