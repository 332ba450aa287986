"""A sentiment classifier that adds up the weights of known words."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.sentiment import LABELS

MAX_BROADCAST_TERMS = 100_000
"""Maximum lexicon size to ship with every task. Larger lexicons use a join with the same result."""

# Lowercases ASCII letters and maps every other byte to a space.
_LETTERS_ONLY = bytes(
    ord(chr(byte).lower() if chr(byte) in string.ascii_letters else " ")
    for byte in range(256)
)


class LexiconClassifier:
    """Labels a text by the sign of its words' total weight. A word is a run of ASCII letters."""

    batch_size = 10_000
    is_cheap = True

    def __init__(self, weights: Mapping[str, int]) -> None:
        terms = [term for term in weights if term]
        self._terms = pa.array(terms, pa.string())
        self._weights = np.array([weights[term] for term in terms], dtype=np.float64)

    def __call__(self, texts: list[str]) -> list[str]:
        cleaned = pa.array(
            [text.encode().translate(_LETTERS_ONLY) for text in texts], pa.binary()
        )
        words = pc.ascii_split_whitespace(cleaned.view(pa.string()))
        term_idx = pc.index_in(words.values, self._terms)
        row_idx = pc.list_parent_indices(words).filter(term_idx.is_valid()).to_numpy()
        scores = np.bincount(
            row_idx, self._weights[term_idx.drop_null().to_numpy()], len(texts)
        )
        return [LABELS[sign + 1] for sign in np.sign(scores).astype(int).tolist()]


class JoinLexiconClassifier(Transformer):
    """Join-based equivalent of ``LexiconClassifier`` for lexicons of any size."""

    def __init__(self, terms: DataFrame) -> None:
        super().__init__()
        self._terms = terms.select("term", "weight")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
        words = F.regexp_extract_all(lowercased, F.lit("[a-z]+"), 0)
        digest = F.sha2("text", 256)
        polarities = (
            dataset.select("text")
            .distinct()
            .withColumn("_digest", digest)
            .select("_digest", F.explode(words).alias("term"))
            .join(self._terms, "term")
            .groupBy("_digest")
            .agg(F.signum(F.sum("weight")).cast("int").alias("_sign"))
        )
        label = F.get(F.lit(list(LABELS)), F.zeroifnull("_sign") + 1).alias(
            "sentiment_label"
        )
        joined = dataset.withColumn("_digest", digest).join(
            polarities, "_digest", "left"
        )
        return joined.select(*dataset.columns, label)


def build_lexicon_classifier(
    terms: DataFrame,
) -> LexiconClassifier | JoinLexiconClassifier:
    """Build a classifier from a table of ``term`` and ``weight``. Terms must be unique."""
    rows = terms.select("term", "weight").take(MAX_BROADCAST_TERMS + 1)
    return (
        LexiconClassifier(dict(rows))
        if len(rows) <= MAX_BROADCAST_TERMS
        else JoinLexiconClassifier(terms)
    )
