"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns, over views
named after the tables. The test suite runs both and compares them; the SQL is a second,
independent statement of each job's rules, not a way of running it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tripwise.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
