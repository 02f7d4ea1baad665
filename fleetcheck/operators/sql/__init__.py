"""Reference SQL (DuckDB dialect) stating what some queries return.

Each `<query>.sql` file here computes the same rows as the job of that
name, written independently in plain SQL over the raw exported tables (so
it removes copied rows itself).  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in this folder."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
