"""Synthetic text generators for the corpus operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.rows import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "aa": "ba da ka la ma na pa ra sa ta be de ke le me ne pe re se te".split(),
    "bb": "bör dün für gül hör kün lös mür nöt pül rös süt tör vün zöl".split(),
    "cc": "жи ши ча ща чу ло мо но по ро со то ду лу му".split(),
}


def random_words(count: int, seed: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(count: int, seed: int, lang: str = "aa") -> str:
    return " ".join(random_words(count, seed, lang))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and ids starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
