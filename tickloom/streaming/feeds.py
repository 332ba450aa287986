"""Streaming jobs that clean bars and news and incrementally update daily sentiment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators.cleaning import normalise_news, filter_valid_bars
from tickloom.operators.sentiment import Classifier, is_cheap, score_news
from tickloom.plans.controls import log_problems
from tickloom.plans.incremental import DailySentimentTable
from tickloom.runtime import checkpointed
from tickloom.schemas import DAY_KEY
from tickloom.sources.loads import LOAD_NO, AppendTable
from tickloom.sources.responses import parse_bodies, explode_results
from tickloom.streaming.core import (
    NEWS_PAGES,
    RAW_BARS,
    RAW_NEWS,
    start_deduplicated_loads,
)

ARTICLE_KEY = ["ticker", "id"]

_SCORE_COLUMNS = [*DAY_KEY, "id", "ingest_seq", "sentiment_score"]


@dataclass(frozen=True)
class SentimentScorer:
    """Scores articles before or after deduplication, depending on the classifier's cost.

    Cheap classifiers run before it to keep article text out of the shuffle; all others run after.
    """

    classifier: Classifier | None

    def before(self, raw_news: DataFrame) -> DataFrame:
        """Normalise articles for deduplication, scoring them if the classifier is cheap."""
        news = normalise_news(raw_news)
        return self._scores(news) if is_cheap(self.classifier) else news

    def after(self, deduplicated_df: DataFrame) -> DataFrame:
        """Return the ticker, date and ``sentiment_score`` of each article with a non-null date."""
        dated_df = deduplicated_df.filter(F.col("date").isNotNull())
        return (
            dated_df
            if is_cheap(self.classifier)
            else checkpointed(self._scores(dated_df))
        )

    def _scores(self, news: DataFrame) -> DataFrame:
        return score_news(news, self.classifier).select(*_SCORE_COLUMNS)


class CleanBarStream:
    """Appends deduplicated, valid bars to a table.

    An invalid first occurrence of a key still suppresses duplicates in later batches.
    """

    feeds = (RAW_BARS,)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.folder = base_path
        self.bars = AppendTable(spark, f"{base_path}/bars", schemas.BARS)
        self.tables = (self.bars,)

    def start(self, raw_bars: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume from its checkpoint."""
        bars = raw_bars.select("ingest_seq", *schemas.BARS.names)
        return start_deduplicated_loads(bars, DAY_KEY, self.folder, self._apply, every)

    def read(self) -> DataFrame:
        """Return all cleaned bars written so far."""
        return self.bars.read().drop(LOAD_NO)

    def _apply(self, load_no: int, new_bars: DataFrame) -> None:
        self.bars.commit(load_no, lambda: filter_valid_bars(new_bars))


class DailySentimentStream:
    """Scores articles and upserts sentiment by publication date, with no limit on lateness."""

    feeds = (RAW_NEWS,)

    def __init__(
        self, spark: SparkSession, base_path: str, classifier: Classifier | None
    ) -> None:
        self.folder = base_path
        self.scoring = SentimentScorer(classifier)
        self.daily = DailySentimentTable(spark, f"{base_path}/daily")
        self.tables = (self.daily.table,)

    def start(self, raw_news: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume from its checkpoint."""
        news = self.scoring.before(raw_news)
        return start_deduplicated_loads(
            news, ARTICLE_KEY, self.folder, self._apply, every
        )

    def read(self) -> DataFrame:
        """Return the current daily sentiment table."""
        return self.daily.read()

    def _apply(self, load_no: int, new_articles: DataFrame) -> None:
        self.daily.update(load_no, self.scoring.after(new_articles))


class NewsPageStream:
    """Appends cleaned articles from JSON news pages to a table and reports unparseable pages."""

    feeds = (NEWS_PAGES,)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        article_schema = StructType(
            [schemas.RESPONSE_ID, schemas.ELEMENT_NO, *schemas.ARTICLES]
        )
        page_schema = StructType([schemas.RESPONSE_ID, schemas.TICKER, schemas.PAGE_NO])
        self.folder = base_path
        self.articles = AppendTable(spark, f"{base_path}/articles", article_schema)
        self.unreadable = AppendTable(
            spark, f"{base_path}/unreadable_pages", page_schema
        )
        self.tables = self.articles, self.unreadable

    def start(self, news_pages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume from its checkpoint."""
        # Represent each unparseable page as a null article so it stays in the same stream.
        placeholders = {
            "results": F.when(F.col("readable"), F.col("results")).otherwise(
                F.array(F.lit(None))
            ),
            "unreadable": F.when(~F.col("readable"), F.col("response_id")),
        }
        pages = parse_bodies(news_pages, schemas.NEWS_ELEMENT).withColumns(placeholders)
        articles = normalise_news(explode_results(pages, "page_no", "unreadable"))
        dedup_keys = ["unreadable", *ARTICLE_KEY]
        return start_deduplicated_loads(
            articles, dedup_keys, self.folder, self._apply, every
        )

    def read(self) -> DataFrame:
        """Return all cleaned articles written so far."""
        return self.articles.read().drop(LOAD_NO)

    def _apply(self, load_no: int, batch_df: DataFrame) -> None:
        self.articles.commit(load_no, lambda: batch_df.dropna(subset="date"))
        self.unreadable.commit(load_no, lambda: batch_df.dropna(subset="unreadable"))
        log_problems(self.unreadable.changes(load_no), "Unreadable news pages")
