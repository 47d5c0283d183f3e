"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file reads the input tables as views named after them.
The tests run these statements beside the Spark plans and compare results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
