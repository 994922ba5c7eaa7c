"""Ready-made jobs over a data folder holding the five source tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` with the defaults a
data team runs (training cutoff 2016-11-01, scoring cutoff 2016-12-01). Jobs
that store results write below the session's ``spark.checkpoint.dir`` and
return the stored copy. SQL stating the expected result of a job, where SQL can state it,
sits beside it as ``<job>.sql`` and is read with :func:`job_sql`.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str | None:
    """The SQL stating the expected result of a job (DuckDB dialect over views named after the tables)."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def sql_jobs() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
