"""Data quality reports for news ingestion and evaluation of sentiment scores."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.calendar import is_weekend
from tickloom.functions.sentiment import label_score
from tickloom.operators.cleaning import normalise_news
from tickloom.operators.copies import deduplicate_keep_first, first_value_aggregates
from tickloom.schemas import DAY_KEY

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
"""Maximum delay between publication and ingestion before an article is flagged as late."""

SCORES = (-1, 0, 1)


def news_quality_report(raw_news: DataFrame) -> DataFrame:
    """Count each ticker's dropped articles by reason and retained articles by quality issue."""
    dedup_keys = ["ticker", "id"]
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("published_utc")
    quality_flags = {
        "no_title": F.col("title") == "",
        "no_description": F.col("description").isNull(),
        "late": delay_micros > LATE_ARRIVAL_THRESHOLD // timedelta(microseconds=1),
    }
    flagged = normalise_news(raw_news).withColumns(
        {"dated": F.col("date").isNotNull(), **quality_flags}
    )
    flagged = flagged.select(*dedup_keys, "ingest_seq", "dated", *quality_flags)
    articles = flagged.groupBy(*dedup_keys).agg(
        F.count("*").alias("copies"), *first_value_aggregates(flagged, dedup_keys)
    )

    has_date = F.col("dated")
    has_id = F.col("id").isNotNull()
    duplicate_count = F.col("copies") - 1
    return articles.groupBy("ticker").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.when(has_id, duplicate_count).otherwise(0)).alias("repeated"),
        F.sum(F.when(~has_id, duplicate_count).otherwise(0)).alias("without_id"),
        F.count_if(~has_date).alias("unreadable_time"),
        F.count_if(has_date).alias("kept"),
        *(F.count_if(has_date & F.col(flag)).alias(flag) for flag in quality_flags),
    )


def news_paging_audit(pages: DataFrame) -> DataFrame:
    """Check whether each ticker's parsed news pages form a complete paginated download."""
    is_readable = F.col("readable")
    has_next = F.coalesce(F.col("next_url") != "", F.lit(False))
    per_page = pages.groupBy("ticker", "page_no").agg(
        F.count("*").alias("responses"),
        F.count_if(~is_readable).alias("unreadable"),
        F.max_by(has_next, F.when(is_readable, F.col("response_id"))).alias("has_next"),
    )
    parsed_page_no = F.when(F.col("has_next").isNotNull(), F.col("page_no"))
    last_page = F.max(parsed_page_no)
    audit = per_page.groupBy("ticker").agg(
        F.sum("responses").alias("n_responses"),
        F.sum("unreadable").alias("unreadable"),
        last_page.alias("last_page"),
        (F.greatest(last_page, F.lit(0)) - F.count_if(parsed_page_no >= 1)).alias(
            "missing_pages"
        ),
        F.coalesce(F.max_by("has_next", parsed_page_no), F.lit(False)).alias(
            "broke_off"
        ),
    )
    has_all_pages = (F.col("missing_pages") == 0) & ~F.col("broke_off")
    return audit.withColumn("complete", F.col("last_page").isNotNull() & has_all_pages)


def unmatched_news(daily_sentiment: DataFrame, panel: DataFrame) -> DataFrame:
    """Count each ticker's articles by whether they join to a panel row, with the reason if not."""
    joined = daily_sentiment.join(
        panel.select(*DAY_KEY, F.col("date").alias("bar")), DAY_KEY, "full"
    )
    ticker_partition = Window.partitionBy("ticker")
    ticker_stats = {
        "first_bar": F.min("bar").over(ticker_partition),
        "last_bar": F.max("bar").over(ticker_partition),
        "all_articles": F.sum("sent_count").over(ticker_partition),
    }
    outcome = (
        F.when(F.col("bar").isNotNull(), "matched")
        .when(F.col("first_bar").isNull(), "no_prices")
        .when(
            ~F.col("date").between(F.col("first_bar"), F.col("last_bar")),
            "outside_history",
        )
        .when(is_weekend(F.col("date")), "weekend")
        .otherwise("no_bar")
    )
    return (
        joined.withColumns(ticker_stats)
        .filter(F.col("sent_count").isNotNull())
        .groupBy("ticker", outcome.alias("outcome"))
        .agg(
            F.sum("sent_count").alias("articles"),
            F.sum("sent_sum").alias("score_sum"),
            (F.sum("sent_count") / F.max("all_articles")).alias("share"),
        )
    )


def unanimous_label_scores(labels: DataFrame) -> DataFrame:
    """Return ``true_score`` for each article id whose manual labels all map to the same score."""
    score = label_score(F.col("label")).cast("int")
    return (
        labels.filter(F.col("label").isNotNull())
        .groupBy("id")
        .agg(F.min(score).alias("true_score"), F.max(score).alias("highest"))
        .filter(F.col("true_score") == F.col("highest"))
        .drop("highest")
    )


def deduplicate_articles(news: DataFrame) -> DataFrame:
    """Deduplicate cleaned news across tickers, keeping the earliest row per non-null article id."""
    return deduplicate_keep_first(
        news.filter(F.col("id").isNotNull()).drop("ticker"), ["id"]
    )


def classifier_agreement(scored_news: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the confusion matrix of predicted scores against manual labels, always as nine rows."""
    predicted = F.col("sentiment_score").cast("int").alias("predicted_score")
    observed = (
        deduplicate_articles(scored_news)
        .join(unanimous_label_scores(labels), "id")
        .select("true_score", predicted, F.lit(1).alias("articles"))
    )
    empty_cells = (
        scored_news.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(SCORES))).alias("true_score"))
        .select("true_score", F.explode(F.lit(list(SCORES))), F.lit(0))
    )
    row_total = F.sum("articles").over(Window.partitionBy("true_score"))
    return (
        observed.union(empty_cells)
        .groupBy("true_score", "predicted_score")
        .agg(F.sum("articles").alias("articles"))
        .withColumn("share", F.try_divide("articles", row_total))
    )
