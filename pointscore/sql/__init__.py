"""Reference SQL (DuckDB dialect) stating the result of queries with a fixed answer.

Each ``.sql`` file in this folder is named for the query it states and reads
the tables as views named ``isolates``, ``isolate_feed``, ``drug_catalog`` and
``scorecards``. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out


ORACLE_SQL = _load()
