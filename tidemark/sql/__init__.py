"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is one SELECT over the input tables registered as
views under their names (``behavior_log``, ``behavior_feed``, ``log_lines``,
``promo_days``, ``item_prices``). They may use the named steps of ``_base.sql`` (clean events,
the summaries, RFM flags and segments, tenure). The tests run them in DuckDB
and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql(name: str) -> str:
    """The full statement for ``name``, with the shared steps prepended."""
    files = resources.files(__name__)
    base = files.joinpath("_base.sql").read_text()
    body = files.joinpath(f"{name}.sql").read_text()
    return f"WITH {base.strip()}\nSELECT * FROM (\n{body.strip()}\n) AS result"
