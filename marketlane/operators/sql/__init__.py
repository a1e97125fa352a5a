"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the named query over tables registered as
views under their own names.  They document the results in plain SQL and
serve as an independent check of the DataFrame implementations.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
