"""DuckDB statements that state what a job returns, used to test the Spark plans.

Each ``sql/<job>.sql`` file is written independently of the Spark code, with
plain range joins and unrolled self-joins where the Spark plan uses
generators, prefix sums or pruning. The statements read the raw tables as
views under their own names (``eth_traces``, ``btc_inputs``, ...), use the
job's default parameters, and return the job's columns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files("chainlens.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    return (resources.files("chainlens.plans") / "sql" / f"{name}.sql").read_text()
