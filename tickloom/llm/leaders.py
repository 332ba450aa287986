"""Top-k selection per query, first within each task and then across tasks.

Results are rows of ``query``, ``id`` and ``score``, ranked by descending score and then ascending
id, with null ids last.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANKING_SORT_KEYS = [
    ("query", "ascending"),
    ("score", "descending"),
    ("id", "ascending"),
]
_TASKS_PER_MERGE_GROUP = 1024


class TopKCollector:
    """Tracks a task's top ``k`` results for each query. Queries are indexed from 0.

    ``bars`` holds each query's score threshold, initially ``lowest``. Lower scores can be skipped.
    """

    def __init__(self, n_queries: int, k: int, lowest: float) -> None:
        self.bars, self._k = np.full(n_queries, lowest), k
        empty = np.empty(0, np.int64)
        self._best = pa.record_batch(
            {"query": empty, "id": empty, "score": self.bars[:0]}
        )

    def offer(self, queries: np.ndarray, ids: pa.Array, scores: np.ndarray) -> None:
        """Merge in candidates and update the threshold of each query that has ``k`` results."""
        if not len(queries):
            return
        candidates = pa.record_batch([queries, ids, scores], schema=self._best.schema)
        ranked = pa.concat_batches([self._best, candidates]).sort_by(_RANKING_SORT_KEYS)
        query = ranked["query"].to_numpy()
        score = ranked["score"].to_numpy()
        rank = 1 + np.arange(len(query)) - np.searchsorted(query, query)
        self.bars[query[rank == self._k]] = score[rank == self._k]
        self._best = ranked.filter(rank <= self._k)

    def results(self, query_ids: pa.Array) -> pa.RecordBatch:
        """Return the top results, mapping each query index to its entry in ``query_ids``."""
        return self._best.set_column(0, "query", query_ids.take(self._best["query"]))


def growing_slices(
    batches: Iterable[pa.RecordBatch], initial_size: int, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices that double in size, so thresholds are high before large slices are scored."""
    size = min(initial_size, max_size)
    for batch in batches:
        while len(batch):
            yield batch[:size]
            batch = batch[size:]
            size = min(2 * size, max_size)


def top_k_per_query(results: DataFrame, k: int) -> DataFrame:
    """Merge per-task results into the top ``k`` for each query, with a 1-based ``rank``.

    Results are first reduced within groups of tasks, so no window partition receives the output of
    every task.
    """
    results = results.withColumn(
        "heat", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE_GROUP)
    )
    for partition_cols in (["query", "heat"], ["query"]):
        window = Window.partitionBy(partition_cols).orderBy(
            F.desc("score"), F.asc_nulls_last("id")
        )
        results = results.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
    return results.drop("heat")
