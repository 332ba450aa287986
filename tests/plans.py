"""Helpers for inspecting physical plans and their execution metrics."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def nodes(plan: str, node_name: str) -> list[str]:
    """Return the description of each ``node_name`` node in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {node_name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows its Parquet scans read. Requires the ``large`` session."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = [
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count shuffled rows that include ``column``. Requires the ``large`` session."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
