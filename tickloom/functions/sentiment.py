"""Build the sentiment classifier's input text and map its labels to scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE = "negative"
NEUTRAL = "neutral"
POSITIVE = "positive"

LABELS = (NEGATIVE, NEUTRAL, POSITIVE)
"""Labels for the scores -1, 0 and 1, in that order."""


def news_text(title: Column | None, description: Column | None) -> Column:
    """Concatenate the title and description. Pass ``None`` for a column missing from the feed."""
    if title is None:
        return F.lit("")
    parts = [title] if description is None else [title, description]
    return F.concat_ws(". ", *(F.coalesce(part, F.lit("")) for part in parts))


def normalised_label(label: Column) -> Column:
    """Lowercase the label, defaulting to neutral if it is null."""
    # Skip `lower` for canonical labels: its first call in a JVM takes seconds to load Unicode data.
    return F.when(label.isin(*LABELS), label).otherwise(
        F.coalesce(F.lower(label), F.lit(NEUTRAL))
    )


def label_score(label: Column) -> Column:
    """Return 1 if the label contains "positive", else -1 for "negative", else 0, ignoring case."""
    text = normalised_label(label)
    return (
        F.when(text.contains(POSITIVE), 1.0)
        .when(text.contains(NEGATIVE), -1.0)
        .otherwise(0.0)
    )
