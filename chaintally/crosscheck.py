"""DuckDB reference queries for validating job results against a second engine.

Each query is named after its job and stored in the ``sql`` directory of the job's package. Queries
reference the input tables by name and share the definitions in ``definitions.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def _get_sql_path(job: Callable):
    package, _, _ = job.__module__.rpartition(".")
    return files(package) / "sql" / f"{job.__name__}.sql"


def add_shared_definitions(query: str) -> str:
    """Prepend the shared definitions to make a query self-contained."""
    definitions = (files("chaintally") / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{query})"


def has_check_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Approximate and ML jobs have none."""
    return _get_sql_path(job).is_file()


def read_job_sql(job: Callable) -> str:
    """Read the job's reference query, which runs standalone if it uses no shared definitions."""
    return _get_sql_path(job).read_text(encoding="utf-8")


def build_check_sql(job: Callable) -> str:
    """Build the full query that reproduces the job's result for its default arguments."""
    return add_shared_definitions(read_job_sql(job))
