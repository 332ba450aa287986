"""Exact batch BM25 search that reuses computation across items with terms in common.

The texts are scanned once to materialize an index of per-document term counts. Items are hash
partitioned into blocks of bounded size, and tasks build a graph of shared term sets for each block.
The graph is sent to the index partitions, where each task scores its documents and keeps the top k.
Postings are never shuffled, so even the most frequent term causes no skew.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Scores
are integers, so summation order cannot affect the ranking.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import (
    to_list_array,
    map_texts,
    to_bytes_and_offsets,
    to_struct_array,
    sanitise_text,
)
from tickloom.llm.leaders import TopKCollector, top_k_per_query, growing_slices
from tickloom.llm.shared_sums import (
    NODE_SCHEMA,
    SharedSumEvaluator,
    build_shared_sum_graph,
)
from tickloom.llm.tables import materialize
from tickloom.runtime import broadcast_if_small
from tickloom.sources.formats import empty_table

# Maximum size of the vocabulary filter sent to the tasks. Above this, all terms are indexed.
MAX_VOCABULARY_BYTES = 8 << 20

# Byte translation table that lowercases A to Z and maps every separator to a space.
_TERM_BYTES = bytes(
    b if b >= 0x80 or bytes([b]).isalnum() else 0x20 for b in range(256)
).lower()
_TERM_COUNTS_SCHEMA = "n_terms long, terms array<string>, counts array<int>"
_RESULTS_SCHEMA = "query long, id long, score long"
_ACCUMULATORS = 1 << 20


@dataclass(frozen=True)
class BM25Config:
    """Fixed-point BM25 parameters, with k1 in tenths and b in hundredths.

    Each index scan handles a block of items with about ``terms_per_block`` terms in total.
    """

    k1_tenths: int = 20
    b_percent: int = 50
    terms_per_block: int = 50_000

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise InvalidConfig("k1 cannot be negative, and b must be from 0 to 100")

    def saturated(self, counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies in millionths, given normalised ``doc_lengths``."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * doc_lengths)


@dataclass(frozen=True)
class TermIndex:
    """Materialized tables of ``documents`` with their term counts, and of IDF ``weights``."""

    documents: DataFrame
    weights: DataFrame
    n_documents: int
    n_terms: int


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, config: BM25Config = BM25Config()
) -> DataFrame:
    """Index ``docs`` for just the terms in ``items``, then ``search`` that index."""
    vocabulary = _explode_terms(items.select("text")).select("term").distinct()
    return search(build_index(docs, vocabulary), items, k, config)


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> TermIndex:
    """Index the term counts of each full text. Terms outside a given ``vocabulary`` may be omitted.

    Each row is a document, including duplicates. Texts that are null or have no terms are ignored.
    """
    allowed_terms = None
    if vocabulary is not None:
        vocabulary = materialize(vocabulary.select("term"))
        size_bytes = (
            vocabulary.select(F.sum(F.octet_length("term") + 4)).first()[0] or 0
        )
        if size_bytes <= MAX_VOCABULARY_BYTES:
            allowed_terms = vocabulary.toArrow()["term"].combine_chunks()

    term_counts = map_texts(
        sanitise_text(),
        lambda texts: _count_terms(texts, allowed_terms),
        _TERM_COUNTS_SCHEMA,
    )
    rows = docs.select(F.col("doc_id").cast("long"), term_counts.alias("counted"))
    documents = materialize(rows.select("doc_id", "counted.*")).where(
        F.col("n_terms") > 0
    )
    n_documents, n_terms = documents.select(F.count("*"), F.sum("n_terms")).first()
    idf = F.floor(1000 * F.log((2 * n_documents + 2) / (2 * F.count("*") + 1))).alias(
        "weight"
    )
    weights = materialize(
        documents.select(F.explode("terms").alias("term")).groupBy("term").agg(idf)
    )
    return TermIndex(documents, weights, n_documents, n_terms or 0)


def search(
    index: TermIndex, items: DataFrame, k: int = 50, config: BM25Config = BM25Config()
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0, counting each query term once.

    The output has exactly ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken
    by ascending ``doc_id``, nulls last. Items that are null or have no indexed terms produce no
    rows, and neither does an empty index. Items are deduplicated, and distinct texts with the same
    id, null or not, are ranked separately.
    """
    if k < 1:
        raise InvalidConfig("k must be at least 1")
    distinct_items = items.select("item_id", "text").distinct()
    queries = materialize(
        distinct_items.withColumn("query", F.monotonically_increasing_id())
    )
    query_terms = materialize(
        _explode_terms(queries).join(index.weights, "term").drop("item_id")
    )
    n_blocks = math.ceil(query_terms.count() / config.terms_per_block)

    def build_block_graph(block_terms: pa.Table) -> pa.Table:
        nodes = build_shared_sum_graph(block_terms)
        return nodes.append_column(
            "block", pa.repeat(block_terms["block"][0], len(nodes))
        )

    blocks = query_terms.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(max(n_blocks, 1)))
    )
    schema = from_arrow_schema(NODE_SCHEMA).add("block", "long")
    graphs = materialize(
        blocks.groupBy("block").applyInArrow(build_block_graph, schema)
    )
    results = [
        top_k_per_query(
            empty_table(items.sparkSession, StructType.fromDDL(_RESULTS_SCHEMA)), k
        )
    ]
    for block in range(n_blocks):
        if nodes := graphs.where(F.col("block") == block).toArrow():
            # Materialize each block's small result to release its graph before collecting the next.
            results.append(
                materialize(
                    top_k_per_query(
                        _score_documents(index, SharedSumEvaluator(nodes), k, config), k
                    )
                )
            )
    item_ids = broadcast_if_small(queries.select("query", "item_id"))
    ranked = reduce(DataFrame.union, results).join(item_ids, "query")
    return ranked.select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def _score_documents(
    index: TermIndex, sums: SharedSumEvaluator, k: int, config: BM25Config
) -> DataFrame:
    """Return each partition's top ``k`` documents for each query in the graph."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collector = TopKCollector(len(sums.queries), k, lowest=1)
        for docs in growing_slices(batches, k, max(_ACCUMULATORS // sums.n_nodes, 1)):
            term_ids = (
                pc.index_in(docs["terms"].flatten(), sums.terms)
                .fill_null(-1)
                .to_numpy()
            )
            postings = np.flatnonzero(term_ids >= 0)
            doc_indices = docs["terms"].value_parent_indices().to_numpy()[postings]
            counts = docs["counts"].flatten().to_numpy()[postings].astype(np.int64)
            saturated_tf = config.saturated(
                counts, docs["length"].to_numpy()[doc_indices]
            )
            scores = sums.totals(
                term_ids[postings], doc_indices, saturated_tf, len(docs)
            )
            query, doc = np.nonzero(scores >= collector.bars[:, None])
            collector.offer(query, docs["doc_id"].take(doc), scores[query, doc])
        yield collector.results(sums.queries)

    # BM25 length normalisation, 1 - b + b * dl / avgdl, in hundredths. Decimals keep the product exact.
    scaled = F.col("n_terms").cast("decimal(18, 0)") * (
        config.b_percent * index.n_documents
    )
    length = (
        100 - config.b_percent + F.call_function("div", scaled, F.lit(index.n_terms))
    )
    documents = index.documents.select(
        "doc_id", "terms", "counts", length.alias("length")
    )
    return documents.mapInArrow(score_partition, _RESULTS_SCHEMA)


def _explode_terms(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ``term`` in its text, and drop ``text``."""
    term_counts = map_texts(sanitise_text(), _count_terms, _TERM_COUNTS_SCHEMA)
    return rows.withColumn("term", F.explode(term_counts["terms"])).drop("text")


def _count_terms(texts: pa.Array, wanted: pa.Array | None = None) -> pa.StructArray:
    """Return each text's total term count, plus per-term counts limited to ``wanted`` if given."""
    data, byte_offsets = to_bytes_and_offsets(texts)
    buffers = map(pa.py_buffer, (byte_offsets, data.tobytes().translate(_TERM_BYTES)))
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    encoded = pc.dictionary_encode(tokens.flatten())
    terms = encoded.dictionary.cast(pa.string())
    codes = encoded.indices.to_numpy()
    token_rows = tokens.value_parent_indices().to_numpy()

    # The split leaves an empty string where a text starts or ends with a separator.
    is_term = pc.binary_length(terms).to_numpy() > 0
    is_indexed = (
        is_term if wanted is None else np.asarray(pc.is_in(terms, wanted)) & is_term
    )
    keys, counts = np.unique(
        (token_rows * len(terms) + codes)[is_indexed[codes]], return_counts=True
    )
    text_idx, term_idx = np.divmod(keys, len(terms))
    list_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return to_struct_array(
        n_terms=np.bincount(token_rows[is_term[codes]], minlength=len(texts)),
        terms=to_list_array(terms.take(term_idx), list_offsets),
        counts=to_list_array(counts.astype(np.int32), list_offsets),
    )
