"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus an escape cost for each longer context. The trees are not updated during scoring,
and each text is assigned the language that encodes it in the fewest bits.

Small trees are broadcast to the tasks. Larger ones are materialized as tables: tasks receive code
lengths for the most frequent n-grams, and a join looks up the rest. Both paths give equal results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import (
    to_list_array,
    lookup_sorted,
    map_texts,
    to_bytes_and_offsets,
    with_memory_release,
    segment_sums,
    to_struct_array,
    text_chunks,
    sanitise_text,
)
from tickloom.llm.context_trees import ROOT, ContextTree, StoredTrees, gram_suffix
from tickloom.llm.tables import (
    min_count_thresholds,
    unused_column_name,
    materialize,
    text_key,
    with_struct_fields,
    with_text_results,
)

UNDETERMINED = "und"

# Pads the context before the first byte of a text. UTF-8 never uses this byte.
_PADDING_BYTE = 0xFF
_CHUNK_BYTES = 2 << 20
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, code_bits: double>"
_PARTIAL_CODE_LENGTHS_SCHEMA = (
    "has_letter boolean, bits array<double>, rest array<struct<gram: long, n: long>>"
)


@dataclass(frozen=True)
class LanguageModels:
    """In-memory context trees for the trained languages, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngram_chunks(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            for column, tree in enumerate(self.trees.values()):
                bits = tree.bits(distinct, self.order).take(indices)
                lengths[:, column] += segment_sums(bits, offsets)
        return lengths

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, with its posterior and code length."""
        is_identifiable = _has_letter(texts) & bool(self.trees)
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = lengths.min(axis=1)
        labels = pa.array([*self.trees, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(
                np.where(is_identifiable, lengths.argmin(axis=1), len(self.trees))
            ),
            score=np.where(
                is_identifiable,
                1 / np.exp2(min_bits[:, None] - lengths).sum(axis=1),
                0.0,
            ),
            code_bits=pa.array(min_bits, mask=~is_identifiable),
        )


@dataclass(frozen=True)
class CodeLengthTable:
    """Lookup table of code lengths in ``bits`` per language (row) for sorted full-length ``grams``."""

    order: int
    grams: np.ndarray
    bits: np.ndarray

    def partly_coded(self, texts: pa.Array) -> pa.StructArray:
        """Sum each text's ``bits`` per language over matched n-grams; count unmatched in ``rest``."""
        lengths = np.zeros((len(texts), len(self.bits)))
        unmatched = [np.empty((3, 0), np.int64)]
        for ngrams, offsets in _iter_ngram_chunks(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            entries = lookup_sorted(
                self.grams, np.arange(len(self.grams)), distinct, -1
            ).take(indices)
            hits = entries[entries >= 0]
            misses = np.flatnonzero(entries < 0)
            hit_offsets = offsets - np.searchsorted(misses, offsets)
            for column, bits in enumerate(self.bits):
                lengths[:, column] += segment_sums(bits.take(hits), hit_offsets)
            miss_rows = np.searchsorted(offsets, misses, "right") - 1
            keys, n = np.unique(
                miss_rows * len(distinct) + indices[misses], return_counts=True
            )
            unmatched.append(
                np.stack([keys // len(distinct), distinct[keys % len(distinct)], n])
            )
        (text_idx, ngram, n), rows = np.concatenate(unmatched, axis=1), np.arange(
            len(texts) + 1
        )
        return to_struct_array(
            has_letter=_has_letter(texts),
            bits=to_list_array(lengths.ravel(), len(self.bits) * rows),
            rest=to_list_array(
                to_struct_array(gram=ngram, n=n), np.searchsorted(text_idx, rows)
            ),
        )


@dataclass(frozen=True)
class MaterializedLanguageModels:
    """Materialized ``trees``, plus code lengths for as many ``frequent`` n-grams as can be broadcast."""

    trees: StoredTrees
    frequent: CodeLengthTable


Models = LanguageModels | MaterializedLanguageModels


def train_language_models(
    docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> Models:
    """Count contexts of up to ``order`` bytes in the full text of every row with a ``lang``.

    Trees are never pruned. At most ``max_grams`` (language, n-gram) entries are collected to the
    driver and sent to the tasks. The rest are joined, so the limit does not affect results.
    """
    if not 0 <= order <= 6:
        raise InvalidConfig("the context order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in text_chunks(texts, _CHUNK_BYTES):
                    for ngrams, _ in _iter_ngram_chunks(chunk, order):
                        ngram, n = pc.value_counts(ngrams).flatten()
                        langs = pa.repeat(lang, len(n))
                        yield pa.record_batch({"lang": langs, "gram": ngram, "n": n})

    labelled = docs.select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    ).dropna()
    full_ngrams = labelled.mapInArrow(
        with_memory_release(count_ngrams), "lang string, gram long, n long"
    )
    suffixes = [gram_suffix(length) for length in range(1, order + 2)]
    counts = materialize(
        full_ngrams.select("lang", F.explode(F.array(*suffixes)).alias("gram"), "n")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    sizes = dict(sorted(counts.groupBy("lang").count().collect()))
    if sum(sizes.values()) > max_grams:
        tables = StoredTrees.from_counts(counts, order, list(sizes))
        return MaterializedLanguageModels(
            tables, _build_code_length_table(counts, tables, max_grams // len(sizes))
        )
    collected = counts.toArrow().sort_by("gram")
    trees = {}
    for lang in sizes:
        lang_counts = collected.filter(pc.equal(collected["lang"], lang))
        trees[lang] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: Models) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` and ``code_bits``, based only on the full text.

    Texts that are null or contain no letters get ``und``, 0 and null, as do all texts if no
    language was trained. Ties go to the language whose name sorts first. No shuffle is needed
    unless the trees are materialized. Even then, texts are encoded once and are not stored again.
    """
    temp_col = unused_column_name(docs)
    return with_struct_fields(
        _with_prediction(docs, models, temp_col), F.col(temp_col)
    ).drop(temp_col)


def filter_by_language_score(
    docs: DataFrame, models: Models, min_score: float = 0.65
) -> DataFrame:
    """Return rows whose language score exceeds ``min_score``, unchanged. ``und`` rows are dropped."""
    temp_col = unused_column_name(docs)
    return (
        _with_prediction(docs, models, temp_col)
        .filter(F.col(temp_col)["score"] > min_score)
        .drop(temp_col)
    )


def _build_code_length_table(
    counts: DataFrame, trees: StoredTrees, limit: int
) -> CodeLengthTable:
    """Collect code lengths for up to ``limit`` of the most frequent full-length n-grams."""
    full_ngrams = counts.filter(F.col("gram") >= 256 ** (trees.order + 1))
    totals = full_ngrams.groupBy("gram").agg(F.sum("n").alias("n"))
    (min_count,) = min_count_thresholds(totals, F.lit("all"), limit).values()
    code_lengths = (
        trees.priced(totals.filter(F.col("n") >= min_count)).toArrow().sort_by("gram")
    )
    bits = (
        pc.list_flatten(code_lengths["bits"])
        .to_numpy()
        .reshape(-1, len(trees.languages))
    )
    return CodeLengthTable(trees.order, code_lengths["gram"].to_numpy(), bits.T.copy())


def _with_prediction(docs: DataFrame, models: Models, output_col: str) -> DataFrame:
    if isinstance(models, LanguageModels):
        prediction = map_texts(
            sanitise_text(), models.predict, _PREDICTION_SCHEMA, _CHUNK_BYTES
        )
        return docs.withColumn(output_col, prediction)
    min_bits = F.col("best")
    lengths = _compute_code_lengths_by_join(docs, models).withColumn(
        "best", F.array_min("bits")
    )
    lang = F.lit(models.trees.languages)[F.array_position("bits", min_bits) - 1]
    normaliser = F.aggregate(
        "bits", F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    results = lengths.select(
        "key", F.struct(lang, 1 / normaliser, min_bits).cast(_PREDICTION_SCHEMA)
    )
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
        _PREDICTION_SCHEMA
    )
    return with_text_results(docs, results, output_col).withColumn(
        output_col, F.coalesce(output_col, undetermined)
    )


def _compute_code_lengths_by_join(
    docs: DataFrame, models: MaterializedLanguageModels
) -> DataFrame:
    """Return the ``key`` and per-language ``bits`` of each distinct text containing a letter."""
    partial = map_texts(
        sanitise_text(),
        models.frequent.partly_coded,
        _PARTIAL_CODE_LENGTHS_SCHEMA,
        _CHUNK_BYTES,
    )
    texts = (
        docs.select(text_key(), partial.alias("own"))
        .select("key", "own.*")
        .filter("has_letter")
    )
    deduped = materialize(texts.dropDuplicates(["key"]))
    unmatched = deduped.select("key", F.inline("rest"))
    weighted_bits = F.transform("bits", lambda bits: F.col("n") * bits).alias("bits")
    joined = unmatched.join(models.trees.priced(unmatched), "gram").select(
        "key", weighted_bits
    )
    sums = (F.sum(F.col("bits")[lang]) for lang in range(len(models.trees.languages)))
    return (
        joined.union(deduped.select("key", "bits"))
        .groupBy("key")
        .agg(F.array(*sums).alias("bits"))
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's n-grams (a byte plus ``order`` context bytes) and text offsets."""
    data, offsets = to_bytes_and_offsets(texts)
    for start in range(0, len(data), _CHUNK_BYTES):
        overlap = min(start, order)
        chunk = data[start - overlap : start + _CHUNK_BYTES]
        text_starts = offsets - (start - overlap)
        text_starts = text_starts[(text_starts >= 0) & (text_starts < len(chunk))]
        ngrams = np.zeros((len(chunk), 8), np.uint8)
        ngrams[:, order + 1] = ROOT
        for distance in range(order + 1):
            ngrams[:, distance] = chunk
            chunk = np.roll(chunk, 1)
            chunk[text_starts] = _PADDING_BYTE
        yield ngrams.view("<i8")[overlap:, 0], np.clip(
            offsets - start, 0, len(chunk) - overlap
        )
