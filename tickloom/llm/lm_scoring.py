"""Score texts with a subword self-attention model and an add-one smoothed unigram baseline.

Texts are split into words on ASCII whitespace, with A to Z lowercased, and one end token is
appended, represented by the empty string. The attention model reads each word as BPE subwords.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.attention import END, Architecture, AttentionModel
from tickloom.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    to_list_array,
    map_texts,
    concat_ranges,
    segment_sums,
    to_struct_array,
    text_chunks,
    sanitise_text,
)
from tickloom.llm.bpe import Tokenizer
from tickloom.llm.tables import min_count_thresholds, unused_column_name, materialize

# Chunks are large because each one emits a count per distinct word or builds a word hash table.
_CHUNK_BYTES = 16 << 20
# A passage extends to the end of the word containing its 512th character.
_PASSAGE_PATTERN = r"(?s).{1,512}+\S*+"
# Text with little whitespace has very long words, so it is spread over more tasks to fit in memory.
_SUBWORDS_PER_TASK = 4_000_000
_MAX_BROADCAST_WORD_BYTES = 64
# Words never contain a carriage return, so its subword can represent the end token.
_END_MARKER = "\r"
# Shared symbol for all subwords not seen in training.
_UNKNOWN_SYMBOL = END + 1


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for the attention model's single epoch of gradient descent.

    Training runs in ``phases``. In each, tasks train model replicas on about ``words_per_task``
    words, and the replicas' weights are averaged. Larger tasks and more phases give more
    sequential steps, and therefore a better model.
    """

    phases: int = 3
    words_per_task: int = 1_500_000
    rate: float = 0.02


@dataclass(frozen=True)
class SymbolEncoder:
    """Maps subword ids to the attention model's symbols using the ``symbols`` lookup array."""

    tokenizer: Tokenizer
    symbols: np.ndarray

    def spell(
        self, subwords: pa.ListArray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened symbols of all words, and ``word_offsets`` as symbol offsets."""
        symbols = pa.array(self.symbols).take(subwords.values).to_numpy()
        return symbols, subwords.offsets.to_numpy()[word_offsets].astype(np.int64)

    def unseen_log_probabilities(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's log probability of choosing its unseen subwords uniformly."""
        n_unseen = np.diff(
            np.searchsorted(np.flatnonzero(symbols == _UNKNOWN_SYMBOL), offsets)
        )
        return -n_unseen * math.log(
            max(np.count_nonzero(self.symbols == _UNKNOWN_SYMBOL), 1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A materialized vocabulary (``word``, count ``n``, ``subwords``) and the attention network."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    speller: SymbolEncoder
    network: AttentionModel


def train_language_model(
    docs: DataFrame,
    tokenizer: Tokenizer,
    config: TrainingConfig = TrainingConfig(),
    architecture: Architecture = Architecture(),
) -> LanguageModel:
    """Train on the text of every row, including duplicates. Null texts are treated as empty.

    The network is initialised from corpus-wide subword frequencies and then trained for one epoch.
    With no input rows, it gives a near-uniform distribution over subwords.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch["text"], _CHUNK_BYTES):
                word_counts = pc.value_counts(_tokenize(texts).values)
                yield pa.record_batch(word_counts.flatten(), names=["word", "n"])

    limit_arrow_batch_size(docs.sparkSession, 4 * _CHUNK_BYTES)
    partial_counts = docs.select(sanitise_text().alias("text")).mapInArrow(
        count_words, "word string, n long"
    )
    subwords = map_texts(
        F.col("word"), lambda words: _encode_subwords(words, tokenizer), "array<int>"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = materialize(counts.withColumn("subwords", subwords))
    n_distinct, n_tokens = vocabulary.select(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()

    encoder, symbol_counts = _fit_symbol_encoder(vocabulary, tokenizer)
    network = AttentionModel.from_counts(symbol_counts, architecture)
    total_tasks = max(
        n_tokens / config.words_per_task, symbol_counts.sum() / _SUBWORDS_PER_TASK
    )
    tasks_per_phase = math.ceil(total_tasks / config.phases)
    passages = materialize(_split_passages(docs))
    lr_schedule = np.linspace(config.rate, 0, config.phases + 1).tolist()
    for phase in range(config.phases):
        phase_passages = passages.filter(F.pmod("draw", F.lit(config.phases)) == phase)
        shards = phase_passages.withColumn(
            "task", F.pmod(F.hash("draw"), F.lit(tasks_per_phase))
        )
        symbols_seen = (
            int(symbol_counts.sum()) * phase // (config.phases * tasks_per_phase)
        )
        network = _train_copies(
            network, encoder, shards, *lr_schedule[phase : phase + 2], symbols_seen
        )
    return LanguageModel(vocabulary, n_tokens, n_distinct, encoder, network)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_words: int = 500_000
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``n_subwords`` and two log10 probabilities.

    ``score`` comes from the attention model and ``base_score`` from the unigram baseline, both over
    the full text. A null or empty text has only the end token. Rows are scored independently,
    regardless of id. Up to ``max_broadcast_words`` short, frequent words are sent to the tasks. The
    remaining counts are looked up with a join, so the limit does not affect results.
    """
    min_count = min_count_thresholds(
        model.vocabulary, F.lit(""), max_broadcast_words
    ).get("", 1)
    is_broadcast = (F.col("n") >= min_count) & (
        F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    )
    frequent = model.vocabulary.filter(is_broadcast).toArrow().combine_chunks()
    encoder, network = model.speller, model.network

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        words = tokens.values
        offsets = tokens.offsets.to_numpy()
        indices = pc.index_in(words, frequent["word"]).fill_null(-1).to_numpy().copy()
        log_counts = np.append(np.log10(frequent["n"].to_numpy() + 1), 0.0)[indices]
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(frequent) + np.arange(len(misses))
        encodings = [
            *frequent["subwords"].chunks,
            _encode_subwords(words.take(misses), encoder.tokenizer),
        ]
        subword_lookup = pa.concat_arrays(
            [chunk.cast(encodings[-1].type) for chunk in encodings]
        )
        encoded = encoder.spell(subword_lookup.take(indices), offsets)
        log_probs = network.log_probabilities(
            *encoded
        ) + encoder.unseen_log_probabilities(*encoded)
        return to_struct_array(
            n_tokens=np.diff(offsets).astype(np.int64),
            n_subwords=np.diff(encoded[1]),
            score=log_probs / math.log(10),
            logs=segment_sums(log_counts, offsets),
            rare=to_list_array(words.take(misses), np.searchsorted(misses, offsets)),
        )

    id_col, partial_col, rare_col = (
        unused_column_name(docs) + suffix for suffix in ("row", "own", "late")
    )
    schema = (
        "n_tokens long, n_subwords long, score double, logs double, rare array<string>"
    )
    scores = map_texts(sanitise_text(), score_batch, schema, _CHUNK_BYTES)
    with_row_ids = docs.withColumns(
        {partial_col: scores, id_col: F.monotonically_increasing_id()}
    )
    scored = materialize(with_row_ids.drop("text"))

    rare_agg = F.struct(
        F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")
    )
    rare_word_stats = (
        scored.select(id_col, F.explode(F.col(partial_col)["rare"]).alias("word"))
        # Vocabulary words are unique, so partitions are even; a hash join avoids sorting both sides.
        .join(model.vocabulary.filter(~is_broadcast).hint("shuffle_hash"), "word")
        .groupBy(id_col)
        .agg(rare_agg.alias(rare_col))
    )
    partial = F.col(partial_col)
    rare = F.col(rare_col)
    n_frequent = partial["n_tokens"] - F.size(partial["rare"])
    pruned = scored.withColumn(
        partial_col, partial.withField("known", n_frequent).dropFields("rare")
    )
    log_count_sum = partial["logs"] + F.coalesce(rare["logs"], F.lit(0.0))
    output_cols = {
        "n_tokens": partial["n_tokens"],
        "n_known": partial["known"] + F.coalesce(rare["known"], F.lit(0)),
        "n_subwords": partial["n_subwords"],
        "base_score": log_count_sum
        - partial["n_tokens"] * math.log10(model.n_tokens + model.n_distinct + 1),
        "score": partial["score"],
    }
    return (
        pruned.join(rare_word_stats, id_col, "left")
        .withColumns(output_cols)
        .drop(id_col, partial_col, rare_col)
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words. An appended space yields the empty string used as the end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _encode_subwords(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
    return tokenizer.encode_each(
        pc.if_else(pc.equal(prefixed, " "), _END_MARKER, prefixed)
    )


def _fit_symbol_encoder(
    vocabulary: DataFrame, tokenizer: Tokenizer
) -> tuple[SymbolEncoder, np.ndarray]:
    """Assign a symbol to each corpus subword. Return the encoder and add-one smoothed counts."""
    occurrences = vocabulary.select(F.explode("subwords").alias("id"), "n")
    subword_counts = (
        occurrences.groupBy("id").agg(F.sum("n").alias("n")).toArrow().sort_by("id")
    )
    ids = subword_counts["id"].to_numpy()
    end_id = tokenizer.ranks[_END_MARKER.encode()]
    symbols = np.full(tokenizer.size, _UNKNOWN_SYMBOL, np.int32)
    symbols[ids[ids != end_id]] = (
        _UNKNOWN_SYMBOL + 1 + np.arange(np.count_nonzero(ids != end_id))
    )
    symbols[end_id] = END
    counts = np.bincount(
        symbols[ids], subword_counts["n"].to_numpy(), _UNKNOWN_SYMBOL + 1
    )
    return SymbolEncoder(tokenizer, symbols), counts + 1


def _split_passages(docs: DataFrame) -> DataFrame:
    """Split each text into passages at word boundaries. ``closes`` flags the final passage."""
    # Append a space so that an empty text still gets a passage for its end token.
    parts = F.regexp_extract_all(
        F.concat(sanitise_text(), F.lit(" ")), F.lit(_PASSAGE_PATTERN), 0
    )
    texts = docs.select("doc_id", parts.alias("parts")).withColumn("n", F.size("parts"))
    passages = texts.select(
        "doc_id", "n", F.posexplode_outer("parts").alias("place", "text")
    )
    is_last = F.col("place") == F.col("n") - 1
    shuffle_key = F.xxhash64("doc_id", "place", "text")
    return passages.select(shuffle_key.alias("draw"), "text", is_last.alias("closes"))


def _train_copies(
    network: AttentionModel,
    encoder: SymbolEncoder,
    shards: DataFrame,
    start_lr: float,
    end_lr: float,
    symbols_seen: int,
) -> AttentionModel:
    """Train a replica of the network on each ``task``'s passages, then average their weights."""

    def train_replica(passages: pa.Table) -> pa.Table:
        passages = passages.sort_by([("draw", "ascending"), ("text", "ascending")])
        tokens = _tokenize(passages["text"].combine_chunks())
        sizes = tokens.value_lengths().to_numpy() - 1 + passages["closes"].to_numpy()
        words = tokens.values.take(concat_ranges(tokens.offsets.to_numpy()[:-1], sizes))
        dict_array = pc.dictionary_encode(words)
        subwords = _encode_subwords(dict_array.dictionary, encoder.tokenizer).take(
            dict_array.indices
        )
        encoded = encoder.spell(subwords, sizes_to_offsets(sizes))
        weights = network.trained(
            *encoded, start_lr, end_lr, symbols_seen
        ).flat_weights()
        n_passages = np.full(len(weights), len(passages))
        return pa.table(
            {"place": np.arange(len(weights)), "weight": weights, "votes": n_passages}
        )

    replicas = shards.groupBy("task").applyInArrow(
        train_replica, "place long, weight float, votes long"
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("votes")) / F.sum(
        "votes"
    )
    averaged = (
        replicas.groupBy("place")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        network.with_flat_weights(averaged["weight"].to_numpy())
        if len(averaged)
        else network
    )
