"""A news classifier trained on manual labels, for use when no pretrained model is available."""

import datetime
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.news_quality import unanimous_label_scores, deduplicate_articles
from tickloom.functions.sentiment import LABELS, NEUTRAL
from tickloom.operators.sentiment import Classifier, article_text, score_news
from tickloom.runtime import checkpointed
from tickloom.sources.files import list_names

HASHED_FEATURES = 2**16

# Kept small because smoothing also applies to the many empty hash buckets.
_SMOOTHING = 0.01

# The headline is the most informative part, so its tokens are also emitted as separate features.
_TOKENIZE_SQL = r"""
    SELECT *, concat(
        regexp_extract_all(lower(text), r'\p{L}+', 0),
        transform(
            regexp_extract_all(lower(substring_index(text, '. ', 1)), r'\p{L}+', 0),
            word -> concat('headline:', word)
        )
    ) AS words
    FROM __THIS__
"""


def labelled_articles(news: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate clean articles and add ``true_score`` where their labels are unanimous."""
    articles = deduplicate_articles(news).select("id", "date", "title", "description")
    return articles.join(unanimous_label_scores(labels), "id", "left")


def fit_text_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes on articles with a ``true_score``; always predict neutral if there are none.

    Fitting is a single aggregation, and the model size does not depend on the vocabulary. The
    result, or a saved model read with ``PipelineModel.load``, can be any job's classifier.
    """
    label_name = F.get(F.lit(list(LABELS)), F.col("true_score") + 1)
    labelled_df = train_df.select(
        article_text(train_df).alias("text"), label_name.alias("name")
    )
    indexer = StringIndexer(inputCol="name", outputCol="label").fit(labelled_df)
    if not indexer.labels:
        neutral_sql = f"SELECT *, '{NEUTRAL}' AS sentiment_label FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=neutral_sql)])
    stages = [
        SQLTransformer(statement=_TOKENIZE_SQL),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="sentiment_label", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(labelled_df))


def save_version(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save the model as the next version (``model_dir/v1``, ``v2``, ...), keeping older ones."""
    model.save(f"{model_dir}/v{_latest_version(spark, model_dir) + 1}")


def load_latest(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest version in ``model_dir``, or ``model_dir`` itself if it is unversioned."""
    version = _latest_version(spark, model_dir)
    return PipelineModel.load(f"{model_dir}/v{version}" if version else model_dir)


def train_sentiment_classifier(
    news: DataFrame,
    labels: DataFrame,
    baseline: Classifier | None,
    test_start: datetime.date,
    model_path: str,
) -> DataFrame:
    """Train on the clean articles before ``test_start`` and save the model to ``model_path``.

    Returns each test article with its true score, if any, and the scores predicted by the
    ``baseline`` and the new model.
    """
    articles = checkpointed(labelled_articles(news, labels))
    train_df = articles.filter(
        (F.col("date") < test_start) & F.col("true_score").isNotNull()
    )
    model = fit_text_classifier(train_df)
    model.save(model_path)

    test_df = articles.filter(F.col("date") >= test_start)
    for name, classifier in {
        "baseline_score": baseline,
        "predicted_score": model,
    }.items():
        score = F.col("sentiment_score").cast("int").alias(name)
        test_df = score_news(test_df, classifier).select(*test_df.columns, score)
    return test_df.drop("title", "description")


def _latest_version(spark: SparkSession, model_dir: str) -> int:
    names = list_names(spark, model_dir)
    return max(
        (int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name)), default=0
    )
