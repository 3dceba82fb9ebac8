"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per
job named after it; the tables are views under their own names. Tests compare
each job with its file."""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
