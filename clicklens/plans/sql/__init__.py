"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` reads the input tables as views named after them
(``ad_clicks``, ``ad_catalog``, ``user_labels``, ``model_scores``,
``token_vectors``).  The tests run them in DuckDB and compare the rows with the
Spark job's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
