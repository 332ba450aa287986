"""Detect verbatim, truncated or lightly edited benchmark items in documents.

Each item's length is rounded down to one of a fixed series of window sizes, and every window of
that size in the item is fingerprinted with SimHash. Sliding windows of the same sizes scan each
document, with a stride small enough that one lines up with an item window wherever the item occurs.
All fingerprints within the Hamming radius are retrieved. Each match aligns an item with a document
span of the same length, which is verified by the weighted Jaccard similarity of word shingles.

Items are also indexed by smaller windows that fit within the shortest excerpt that could reach the
similarity threshold. These must match exactly, so contiguous excerpts are found at any radius.

Words are lower-cased runs of letters and digits. Words and shingles are weighted by inverse
document frequency (IDF) across items, so a prompt template shared by all items contributes little.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    lookup_sorted,
    map_texts,
    concat_ranges,
    to_struct_array,
    sanitise_text,
)
from tickloom.llm.simhash import (
    MAX_WEIGHT,
    ExactIndex,
    HammingIndex,
    window_fingerprints,
)
from tickloom.llm.tables import (
    unused_column_name,
    materialize,
    text_key,
    with_text_results,
)
from tickloom.llm.words import hash_words, shingles

_LEAKS_SCHEMA = "array<struct<similarity: double, item_id: long, first_word: long>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"similarity": pa.float64(), "item_id": pa.int64(), "first_word": pa.int64()}
)
_CANDIDATE_SPANS_SCHEMA = (
    "array<struct<item: long, item_id: long, first_word: long, common: double, whole: double,"
    " others: array<long>>>"
)
_CANDIDATE_SPAN_ARROW_TYPE = pa.struct(
    dict.fromkeys(["item", "item_id", "first_word"], pa.int64())
    | {"common": pa.float64(), "whole": pa.float64(), "others": pa.list_(pa.int64())}
)
_WINDOWS_SCHEMA = "array<struct<size: int, radius: int, prints: array<long>>>"
_WINDOW_ARROW_TYPE = pa.struct(
    {"size": pa.int32(), "radius": pa.int32(), "prints": pa.list_(pa.int64())}
)
# Maximum number of shared shingle counts to broadcast. Above this, they are joined instead.
_MAX_SHARED_FEATURES = 1_000_000
_WEIGHT_SLOTS = 1 << 20
# Maximum number of fingerprint copies across the indexes of one pass, at 48 bytes each.
_MAX_INDEX_ENTRIES = 3_000_000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity threshold and search settings for leak detection.

    Verbatim copies, and contiguous excerpts that reach ``min_similarity``, are found at any
    ``radius``. A larger radius finds more edited copies, but every four extra bits cost about ten
    times as many fingerprint comparisons. Each pass over the documents searches for items totalling
    about ``words_per_pass`` words, which limits the broadcast to roughly 20 bytes per word. Larger
    benchmarks take more passes.
    """

    min_similarity: float = 0.5
    shingle_words: int = 3
    radius: int = 11
    words_per_pass: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and the ``leaks`` found in the full text, most similar first.

    Each leak holds an item's highest ``similarity``, its ``item_id`` and the ``first_word`` of the
    earliest span with that score. Null and empty texts are never flagged, and an empty benchmark
    flags nothing. Items that are null or shorter than a shingle never match, and repeated items
    are deduplicated. A single pass needs no shuffle. Multiple passes materialize only their
    matches, which are joined back to the documents once. With over a million shared shingles, their
    counts are joined to the candidates instead of broadcast, with the same results.
    """
    with_leaks = _with_leaks(docs, benchmark, config, "leaks")
    return with_leaks.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags, leaving the rest unchanged."""
    leaks_col = unused_column_name(docs)
    return (
        _with_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _stride(size: int) -> int:
    """Return the stride, in words, between consecutive document windows."""
    return min(math.ceil(size / 4), 4)


def _window_size(item_words: int) -> int:
    """Return the largest size, in steps of about 1.5x, at which an item has ``stride`` windows."""
    size = 1
    while (next_size := size + max(size // 2, 1)) + _stride(
        next_size
    ) - 1 <= item_words:
        size = next_size
    return size


@dataclass(frozen=True)
class _IdfWeights:
    """IDF weights of hashed features across items. Unlisted features default to a count of 1."""

    features: np.ndarray
    counts: np.ndarray
    n_items: int

    def weights(self, features: np.ndarray) -> np.ndarray:
        counts = lookup_sorted(self.features, self.counts, features.view(np.int64), 1)
        return np.log1p(self.n_items / counts) / np.log1p(self.n_items)


@dataclass(frozen=True)
class _Fingerprinter:
    """Computes fingerprints and shingle weights consistently for items and documents."""

    word_rarity: _IdfWeights
    shingle_rarity: _IdfWeights
    search: LeakSearchConfig

    def item_windows(self, items: pa.Array) -> pa.Array:
        """Fingerprint every window of each item's words, grouped by window size and radius."""
        word_arrays = (item.values.to_numpy().view(np.uint64) for item in items)
        return pa.array(
            [list(self._windows(words)) for words in word_arrays],
            pa.list_(_WINDOW_ARROW_TYPE),
        )

    def _windows(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        radius_by_size = {_window_size(self._shortest_quote(words)): 0}
        radius_by_size[_window_size(len(words))] = self.search.radius
        window_starts = {
            size: np.arange(len(words) - size + 1) for size in radius_by_size
        }
        for size, fingerprints in self._fingerprints(words, window_starts).items():
            yield size, radius_by_size[size], fingerprints.view(np.int64)

    def _shortest_quote(self, words: np.ndarray) -> int:
        """Return a lower bound on the words an excerpt needs to reach ``min_similarity``."""
        item_shingles = shingles(words, self.search.shingle_words)
        # The tolerance stops rounding errors from excluding an excerpt exactly at the threshold.
        min_weight = (
            self.search.min_similarity
            * self._weight(set(item_shingles.tolist()))
            * (1 - 1e-9)
        )
        prefix_sums = np.append(0, self.shingle_rarity.weights(item_shingles).cumsum())
        stops = np.searchsorted(prefix_sums, prefix_sums[:-1] + min_weight)
        lengths = (stops - np.arange(len(item_shingles)))[stops < len(prefix_sums)]
        return (
            max(int(lengths.min(initial=len(item_shingles))), 1)
            + self.search.shingle_words
            - 1
        )

    def _weight(self, features: set[int]) -> float:
        return math.fsum(self.shingle_rarity.weights(np.fromiter(features, np.uint64)))

    def _fingerprints(
        self, words: np.ndarray, window_starts: dict
    ) -> dict[int, np.ndarray]:
        slots = words.view(np.int64) & (_WEIGHT_SLOTS - 1)
        return window_fingerprints(words, self._word_weights.take(slots), window_starts)

    @cached_property
    def _word_weights(self) -> np.ndarray:
        """Lookup table of integer weights, indexed by the low bits of a word's hash."""
        shared_words = self.word_rarity.features
        table = np.full(_WEIGHT_SLOTS, MAX_WEIGHT, np.uint8)
        table[shared_words & (_WEIGHT_SLOTS - 1)] = np.ceil(
            MAX_WEIGHT * self.word_rarity.weights(shared_words)
        )
        return table


@dataclass(frozen=True)
class _Matcher(_Fingerprinter):
    """Matches texts against a subset of the items. Each worker indexes their ``windows`` once."""

    items: pa.Table

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text. Requires IDF weights for all shingles."""
        best_matches = [{} for _ in range(len(texts))]
        for row, item, first_word, span in self._stretches(texts):
            similarity = self._similarity(item, span)
            is_better = (
                item not in best_matches[row] or similarity > best_matches[row][item][0]
            )
            if is_better and similarity >= self.search.min_similarity:
                best_matches[row][item] = (
                    similarity,
                    self.items["item_id"][item].as_py(),
                    first_word,
                )
        return pa.array(
            [list(leaks.values()) for leaks in best_matches], pa.list_(_LEAK_ARROW_TYPE)
        )

    def candidates(self, texts: pa.Array) -> pa.Array:
        """Return each text's candidate spans. Requires IDF weights only for these items' shingles.

        ``common`` is the weight of the intersection, ``whole`` is the item's total weight, and
        ``others`` lists the span's remaining shingles, which are weighted later.
        """
        candidate_spans = [[] for _ in range(len(texts))]
        for row, item, first_word, span in self._stretches(texts):
            item_shingles = self._item_shingles(item)
            span_shingles = set(span.tolist())
            overlap_weight = self._weight(item_shingles & span_shingles)
            item_weight = self._weight(item_shingles)
            if overlap_weight / item_weight >= self.search.min_similarity:
                extra_shingles = np.fromiter(
                    span_shingles - item_shingles, np.uint64
                ).view(np.int64)
                item_id = self.items["item_id"][item].as_py()
                candidate_spans[row].append(
                    (
                        item,
                        item_id,
                        first_word,
                        overlap_weight,
                        item_weight,
                        extra_shingles,
                    )
                )
        return pa.array(candidate_spans, pa.list_(_CANDIDATE_SPAN_ARROW_TYPE))

    def _stretches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield (text index, item index, word offset, span shingles) per alignment, in order."""
        words, offsets = hash_words(texts, keep_punctuation=False)
        width = self.search.shingle_words
        all_shingles = shingles(words, width)
        for row, item, item_start in sorted(set(self._alignments(words, offsets))):
            start = max(item_start, offsets[row])
            stop = min(item_start + len(self._item_words(item)), offsets[row + 1])
            yield row, item, start - offsets[row], all_shingles[
                start : max(stop - width + 1, start)
            ]

    def _alignments(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied item start) for each fingerprint match."""
        window_starts = {}
        for size in self._indexes:
            counts = np.maximum((np.diff(offsets) - size) // _stride(size) + 1, 0)
            steps = concat_ranges(np.zeros_like(counts), counts)
            window_starts[size] = (
                np.repeat(offsets[:-1], counts) + _stride(size) * steps
            )
        for size, fingerprints in self._fingerprints(words, window_starts).items():
            for index, items, positions in self._indexes[size]:
                window_indices, entry_indices = index.search(fingerprints)
                starts = window_starts[size][window_indices]
                rows = np.searchsorted(offsets, starts, "right") - 1
                item_starts = starts - positions[entry_indices]
                yield from zip(
                    rows.tolist(), items[entry_indices].tolist(), item_starts.tolist()
                )

    def _similarity(self, item: int, span: np.ndarray) -> float:
        item_shingles = self._item_shingles(item)
        span_shingles = set(span.tolist())
        if item_shingles.isdisjoint(span_shingles):
            return 0.0
        return self._weight(item_shingles & span_shingles) / self._weight(
            item_shingles | span_shingles
        )

    def _item_words(self, item: int) -> np.ndarray:
        return self.items["words"][item].values.to_numpy().view(np.uint64)

    def _item_shingles(self, item: int) -> set[int]:
        return set(shingles(self._item_words(item), self.search.shingle_words).tolist())

    @cached_property
    def _indexes(
        self,
    ) -> dict[int, list[tuple[HammingIndex | ExactIndex, np.ndarray, np.ndarray]]]:
        """Indexes keyed by window size, with each fingerprint's item and position in that item."""
        windows = self.items["windows"].combine_chunks()
        sizes, radii, fingerprints = windows.flatten().flatten()
        sizes = sizes.to_numpy()
        radii = radii.to_numpy()
        counts = fingerprints.value_lengths().to_numpy()
        item_indices = windows.value_parent_indices().to_numpy().astype(np.int32)
        max_copies = _MAX_INDEX_ENTRIES // max(int(counts[radii > 0].sum()), 1)
        indexes = defaultdict(list)
        for size, radius in sorted(set(zip(sizes.tolist(), radii.tolist()))):
            mask = (sizes == size) & (radii == radius)
            entries = fingerprints.filter(mask).flatten().to_numpy().view(np.uint64)
            index = (
                HammingIndex(entries, radius, max_copies)
                if radius
                else ExactIndex(entries)
            )
            positions = concat_ranges(np.zeros_like(counts[mask]), counts[mask]).astype(
                np.int32
            )
            indexes[size].append(
                (index, item_indices[mask].repeat(counts[mask]), positions)
            )
        return indexes


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig, output_col: str
) -> DataFrame:
    items = materialize(_hash_items(benchmark, config.shingle_words))
    n_items, n_words = items.select(F.count("*"), F.sum(F.size("words"))).first()
    word_idf = _build_word_idf(items, n_items)
    shingle_counts = materialize(_count_shared_features(items, "shingles"))
    broadcast_idf = (
        _build_idf_weights(shingle_counts, n_items)
        if shingle_counts.count() <= _MAX_SHARED_FEATURES
        else None
    )
    n_passes = math.ceil((n_words or 0) / config.words_per_pass)
    empty_leaks = F.array().cast(_LEAKS_SCHEMA)

    def build_matcher(pass_index: int) -> _Matcher:
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(n_passes)) == pass_index
        )
        pass_shingles = pass_items.select(F.explode("shingles").alias("feature"))
        shingle_idf = broadcast_idf or _build_idf_weights(
            shingle_counts.join(pass_shingles, "feature", "left_semi"), n_items
        )
        fingerprinter = _Fingerprinter(word_idf, shingle_idf, config)

        def fingerprint_windows(words: pa.Array) -> pa.Array:
            return fingerprinter.item_windows(words)

        fingerprinted = pass_items.withColumn(
            "windows", F.arrow_udf(fingerprint_windows, _WINDOWS_SCHEMA)("words")
        )
        return _Matcher(
            word_idf, shingle_idf, config, fingerprinted.drop("shingles").toArrow()
        )

    def build_leaks_column(pass_index: int) -> Column:
        return _apply_matcher(
            docs, build_matcher(pass_index), _Matcher.leaks, _LEAKS_SCHEMA
        )

    def find_matches(pass_index: int) -> DataFrame:
        if not broadcast_idf:
            return _find_leaks_by_join(docs, build_matcher(pass_index), shingle_counts)
        return docs.select(
            text_key(),
            F.posexplode(build_leaks_column(pass_index)).alias("place", "leak"),
        ).distinct()

    if not n_passes:
        return docs.withColumn(output_col, empty_leaks)
    if n_passes == 1 and broadcast_idf:
        return docs.withColumn(output_col, F.sort_array(build_leaks_column(0), False))
    # Each pass is a separate job, so no task holds more than one index. Only matches are stored.
    matches = reduce(
        DataFrame.union,
        (materialize(find_matches(i).select("key", "leak")) for i in range(n_passes)),
    )
    leaks_by_text = matches.groupBy("key").agg(
        F.sort_array(F.collect_list("leak"), False)
    )
    return with_text_results(docs, leaks_by_text, output_col).withColumn(
        output_col, F.coalesce(output_col, empty_leaks)
    )


def _apply_matcher(
    docs: DataFrame,
    matcher: _Matcher,
    match_fn: Callable[[_Matcher, pa.Array], pa.Array],
    returns: str,
) -> Column:
    """Apply the matcher to each text, broadcasting it so its indexes are reused across tasks."""
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(matcher)
    return map_texts(
        sanitise_text(), lambda texts: match_fn(broadcast_matcher.value, texts), returns
    )


def _find_leaks_by_join(
    docs: DataFrame, matcher: _Matcher, shingle_counts: DataFrame
) -> DataFrame:
    """Return the best ``leak`` per text ``key`` and item, scored by joining the shingle counts."""
    candidates = F.posexplode(
        _apply_matcher(docs, matcher, _Matcher.candidates, _CANDIDATE_SPANS_SCHEMA)
    )
    n_items = F.lit(matcher.shingle_rarity.n_items)
    weight = F.log1p(n_items / F.coalesce("n", F.lit(1))) / F.log1p(n_items)
    weights = F.collect_list(F.when(F.col("feature").isNotNull(), weight))
    # Sum in sorted order so that equally similar spans get bit-identical scores.
    extra_weight = F.aggregate(
        F.sort_array(weights), F.lit(0.0), lambda acc, x: acc + x
    )
    leak = F.struct("similarity", "item_id", "first_word")
    return (
        docs.select(text_key(), candidates.alias("place", "stretch"))
        .dropDuplicates(["key", "place"])
        .select("key", "place", "stretch.*")
        .withColumn("feature", F.explode_outer("others"))
        .join(shingle_counts, "feature", "left")
        .groupBy("key", "place", "item", "item_id", "first_word", "common", "whole")
        .agg((F.col("common") / (F.col("whole") + extra_weight)).alias("similarity"))
        .filter(F.col("similarity") >= matcher.search.min_similarity)
        .groupBy("key", "item")
        .agg(F.max_by(leak, F.struct("similarity", -F.col("first_word"))).alias("leak"))
    )


def _hash_items(benchmark: DataFrame, width: int) -> DataFrame:
    def extract_features(texts: pa.Array) -> pa.Array:
        words, offsets = hash_words(texts, keep_punctuation=False)
        shingle_arrays = [
            shingles(item_words, width) for item_words in np.split(words, offsets[1:-1])
        ]
        return to_struct_array(
            words=to_list_array(words.view(np.int64), offsets),
            shingles=to_list_array(
                np.concatenate(shingle_arrays).view(np.int64),
                sizes_to_offsets(list(map(len, shingle_arrays))),
            ),
        )

    hashed = map_texts(
        sanitise_text(), extract_features, "words array<long>, shingles array<long>"
    )
    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    return (
        items.select("item_id", hashed.alias("hashed"))
        .select("item_id", "hashed.*")
        .filter(F.size("shingles") > 0)
    )


def _count_shared_features(items: DataFrame, column: str) -> DataFrame:
    """Return each ``feature`` in the column that occurs in multiple items, with item count ``n``."""
    features = items.select(F.explode(F.array_distinct(column)).alias("feature"))
    return (
        features.groupBy("feature").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    )


def _build_word_idf(items: DataFrame, n_items: int) -> _IdfWeights:
    """Build IDF weights for shared words, keeping the highest hash in each weight table slot."""
    by_slot = _count_shared_features(items, "words").groupBy(
        F.col("feature").bitwiseAND(_WEIGHT_SLOTS - 1)
    )
    max_per_slot = by_slot.agg(F.max(F.struct("feature", "n")).alias("word"))
    return _build_idf_weights(max_per_slot.select("word.*"), n_items)


def _build_idf_weights(counts: DataFrame, n_items: int) -> _IdfWeights:
    sorted_counts = counts.toArrow().sort_by("feature")
    return _IdfWeights(
        sorted_counts["feature"].to_numpy(), sorted_counts["n"].to_numpy(), n_items
    )
