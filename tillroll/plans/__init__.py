"""Named jobs: each takes a SparkSession and a folder of tables and returns a DataFrame."""
from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, over views named after the tables.

    Used to test the jobs; ``None`` when the job has no SQL statement (its
    result depends on hashing or on a stream).
    """
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
