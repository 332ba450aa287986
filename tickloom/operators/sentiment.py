"""Article sentiment scoring and daily aggregation."""

import logging
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig
from tickloom.functions.sentiment import (
    NEUTRAL,
    label_score,
    news_text,
    normalised_label,
)
from tickloom.operators.cleaning import (
    get_article_key_columns,
    clean_news,
    clean_scoped_news,
)
from tickloom.operators.copies import get_ingest_order_columns
from tickloom.operators.features import feature_store
from tickloom.schemas import DAY_KEY

logger = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE = 16

TextClassifier = Callable[[list[str]], Sequence[str | None]]

Classifier = TextClassifier | Transformer
"""A picklable function from texts to labels, or a fitted Spark ML model that reads the column
``text`` and adds ``sentiment_label``."""


def article_text(news: DataFrame) -> Column:
    """Build the classifier input from the title and description columns, where present."""
    parts = (
        F.col(name) if name in news.columns else None
        for name in ("title", "description")
    )
    return news_text(*parts)


def label_to_score(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score`` for labels from any source."""
    return df.withColumns(
        {
            "sentiment_label": normalised_label(F.col(label_col)),
            "sentiment_score": label_score(F.col(label_col)),
        }
    )


def with_neutral_sentiment(news: DataFrame) -> DataFrame:
    """Score every article as neutral, so that a run can continue without a classifier."""
    logger.warning(
        "No sentiment classifier is available; all news is scored as neutral."
    )
    return news.withColumns(
        {"sentiment_label": F.lit(NEUTRAL), "sentiment_score": F.lit(0.0)}
    )


def score_news(
    news: DataFrame, classifier: Classifier | None, batch_size: int | None = None
) -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score`` to every article.

    A callable receives untruncated texts in batches of ``batch_size``, which defaults to its own
    ``batch_size`` attribute, or else 16. If it raises, the job fails; the neutral fallback applies
    only to ``classifier=None``, so scored and unscored rows are never mixed.
    """
    if classifier is None:
        return with_neutral_sentiment(news)
    if isinstance(classifier, Transformer):
        labelled_df = classifier.transform(news.withColumn("text", article_text(news)))
        labelled_df = labelled_df.select(*news.columns, "sentiment_label")
    else:
        if batch_size is None:
            batch_size = getattr(classifier, "batch_size", DEFAULT_BATCH_SIZE)
        label = _batched_udf(classifier, batch_size)(article_text(news))
        labelled_df = news.withColumn("sentiment_label", label)
    return label_to_score(labelled_df, "sentiment_label")


def is_cheap(classifier: Classifier | None) -> bool:
    """Return whether scoring text is cheaper than shuffling it, per the ``is_cheap`` attribute."""
    return classifier is None or getattr(classifier, "is_cheap", False)


def article_scores(
    raw_news: DataFrame, classifier: Classifier | None, scopes: DataFrame | None = None
) -> DataFrame:
    """Clean and score the articles in ``scopes``, for callers that do not need the text.

    Without ``scopes``, a classifier that ``is_cheap`` runs before deduplication to keep the text
    out of the shuffle. Otherwise only the articles that remain after cleaning are scored.
    """
    if scopes is not None or not is_cheap(classifier):
        return score_news(clean_scoped_news(raw_news, scopes), classifier)
    required_cols = {
        "ticker",
        "published_utc",
        *get_article_key_columns(raw_news),
        *get_ingest_order_columns(raw_news),
    }
    unused_cols = [name for name in raw_news.columns if name not in required_cols]
    scores = score_news(raw_news, classifier).drop("sentiment_label", *unused_cols)
    return clean_news(scores, keep=["sentiment_score"])


def aggregate_daily_sentiment(scored_news: DataFrame) -> DataFrame:
    """Compute the mean, sum and count of scores per ticker and UTC publication date."""
    return scored_news.groupBy(*DAY_KEY).agg(
        F.avg("sentiment_score").alias("sent_mean"),
        F.sum("sentiment_score").alias("sent_sum"),
        F.count("sentiment_score").alias("sent_count"),
    )


def build_sentiment_features(
    panel: DataFrame, news: DataFrame, classifier: Classifier | None
) -> DataFrame:
    """Score clean news and add its daily sentiment to the panel."""
    return feature_store(panel, aggregate_daily_sentiment(score_news(news, classifier)))


def _batched_udf(
    classifier: TextClassifier, batch_size: int
) -> Callable[[Column], Column]:
    if batch_size < 1:
        raise InvalidConfig(f"batch_size must be at least 1, not {batch_size}")

    @F.arrow_udf("string")
    def classify(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrow_batch in arrow_batches:
            texts = arrow_batch.to_numpy(zero_copy_only=False).tolist()
            labels = []
            for start in range(0, len(texts), batch_size):
                batch = texts[start : start + batch_size]
                labels.extend(classifier(batch))
                if len(labels) != start + len(batch):
                    raise ValueError(
                        "the classifier must return one label for each text"
                    )
            yield pa.array(labels, pa.string())

    return classify
