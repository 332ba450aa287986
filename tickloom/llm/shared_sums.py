"""Common subexpression elimination for queries that each sum their term scores.

Term sets shared by several queries are mined greedily, and each becomes a node in a directed
acyclic graph. Both shared nodes and queries are sums of terms and earlier nodes. For a batch of
documents, each node is computed once as a row of accumulators, however many queries use it.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import sizes_to_offsets, concat_ranges

# Node ID, query ID (null for shared nodes), and the weighted terms and child nodes to sum.
NODE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "query": pa.int64(),
        "terms": pa.list_(pa.string()),
        "weights": pa.list_(pa.int64()),
        "parts": pa.list_(pa.int64()),
    }
)


def mine_shared_sets(queries: Iterable[Iterable[int]], n_terms: int) -> list[list[int]]:
    """Return the operands of each shared set in topological order, then those of each query.

    Operand IDs below ``n_terms`` are terms, and the rest are shared sets. Each step picks the most
    frequent operand and the one that co-occurs with it most often. The intersection of the queries
    containing both becomes a new operand, which later sets may include.
    """
    operands = [set(terms) for terms in queries]
    queries_by_operand = defaultdict(set)
    for query, terms in enumerate(operands):
        for term in terms:
            queries_by_operand[term].add(query)
    shared_sets = []
    heap = sorted(
        (-len(query_ids), term) for term, query_ids in queries_by_operand.items()
    )
    while heap and -heap[0][0] > 1:
        neg_count, seed = heapq.heappop(heap)
        if -neg_count == len(queries_by_operand[seed]):
            cooccurrences = Counter(
                chain.from_iterable(
                    operands[query] for query in queries_by_operand[seed]
                )
            )
            cooccurrences[seed] = 0
            paired_operand, pair_count = cooccurrences.most_common(1)[0]
            if pair_count < 2:
                continue
            matching_queries, new_operand = queries_by_operand[
                seed
            ] & queries_by_operand[paired_operand], n_terms + len(shared_sets)
            common_operands = set.intersection(
                *(operands[query] for query in matching_queries)
            )
            for query in matching_queries:
                operands[query] -= common_operands
                operands[query].add(new_operand)
            for operand in common_operands:
                queries_by_operand[operand] -= matching_queries
            queries_by_operand[new_operand] = matching_queries
            shared_sets.append(common_operands)
            heapq.heappush(heap, (-len(matching_queries), new_operand))
        heapq.heappush(heap, (-len(queries_by_operand[seed]), seed))
    return [sorted(node_operands) for node_operands in (*shared_sets, *operands)]


def build_shared_sum_graph(query_terms: pa.Table) -> pa.Table:
    """Build a ``NODE_SCHEMA`` table from distinct rows of ``query``, ``term`` and term ``weight``."""
    query_terms = query_terms.sort_by([("query", "ascending"), ("term", "ascending")])
    encoded_terms = pc.dictionary_encode(query_terms["term"].combine_chunks())
    terms = encoded_terms.dictionary.to_pylist()
    term_ids = encoded_terms.indices.to_numpy()
    weights = dict(zip(term_ids.tolist(), query_terms["weight"].to_pylist()))
    queries, query_starts = np.unique(
        query_terms["query"].to_numpy(), return_index=True
    )
    node_operands = mine_shared_sets(
        (ids.tolist() for ids in np.split(term_ids, query_starts[1:])), len(terms)
    )
    node_term_ids = [
        [operand for operand in operands if operand < len(terms)]
        for operands in node_operands
    ]
    columns = [
        np.arange(len(node_operands)),
        [None] * (len(node_operands) - len(queries)) + queries.tolist(),
        [[terms[term_id] for term_id in ids] for ids in node_term_ids],
        [[weights[term_id] for term_id in ids] for ids in node_term_ids],
        [
            [operand - len(terms) for operand in operands if operand >= len(terms)]
            for operands in node_operands
        ],
    ]
    return pa.table(columns, schema=NODE_SCHEMA)


class SharedSumEvaluator:
    """Evaluates a shared-sum graph stored as a ``NODE_SCHEMA`` table."""

    def __init__(self, nodes: pa.Table) -> None:
        (nodes,) = nodes.sort_by("node").combine_chunks().to_batches()
        encoded_terms = pc.dictionary_encode(nodes["terms"].flatten())
        term_ids = encoded_terms.indices.to_numpy()
        self.terms = encoded_terms.dictionary
        self.n_nodes = len(nodes)
        self.queries = nodes["query"].drop_null()
        self._weights = np.zeros(len(self.terms), np.int64)
        self._weights[term_ids] = nodes["weights"].flatten().to_numpy()
        self._users = (
            nodes["terms"].value_parent_indices().to_numpy()[np.argsort(term_ids)]
        )
        self._n_users = np.bincount(term_ids)
        self._parts = [
            (node, children)
            for node, children in enumerate(nodes["parts"].to_pylist())
            if children
        ]

    def totals(
        self,
        term_ids: np.ndarray,
        doc_indices: np.ndarray,
        values: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Return the weighted sums of posting values as a query-by-document matrix."""
        accumulators = np.zeros((self.n_nodes, n_documents), np.int64)
        node_counts = self._n_users[term_ids]
        node_ids = self._users[
            concat_ranges(sizes_to_offsets(self._n_users)[term_ids], node_counts)
        ]
        flat_indices = node_ids * n_documents + np.repeat(doc_indices, node_counts)
        np.add.at(
            accumulators.ravel(),
            flat_indices,
            np.repeat(self._weights[term_ids] * values, node_counts),
        )
        for node, children in self._parts:
            for child in children:
                accumulators[node] += accumulators[child]
        return accumulators[-len(self.queries) :]
