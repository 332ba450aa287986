"""Built-in queries: functions that take a SparkSession and data directory and return a DataFrame.

A query that runs a job creates a scratch workspace in the cluster's shared directory and returns
the job's output. To choose the output directory, call the job in ``tickloom.plans`` directly.

For results that can be expressed in SQL, the ``sql`` directory holds DuckDB reference queries,
written for clarity rather than scale. The tests check the Spark jobs against these queries.
"""

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` and recursively expand its ``{other}`` placeholders."""
    return expand_sql(
        resources.files(__name__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def expand_sql(statement: str) -> str:
    """Replace each ``{name}`` in ``statement`` with ``sql/<name>.sql`` as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
