"""Jobs: each reads the tables under a folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults describe a month-end run on 2024-01-31. Steps that write (exports,
routed outputs, the collector store, findings tables) run when their output
location is given, or by default in the session's warehouse folder where a job
says so.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect, tables as views of the same names) stating what
    the job ``name`` returns; used to test the jobs."""
    return resources.files("ratewise.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL statement."""
    folder = resources.files("ratewise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
