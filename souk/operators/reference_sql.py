"""Reference SQL for some queries, kept beside the operators they describe.

Each `sql/<query>.sql` file states, in plain SQL over the raw tables
registered as views under their source names, what the query of that name
returns. Tests run it with DuckDB on small tables and compare the result with
the Spark operator's.
"""

from __future__ import annotations

from importlib import resources

from souk.operators.reports import REPORTS


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text: every file in `sql/`, and the report refresh put together from them."""
    folder = resources.files("souk.operators") / "sql"
    out: dict[str, str] = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    # the refresh returns the number of rows of every report
    out["business_reports_refresh"] = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, count(*) AS rows FROM (\n{out[name].rstrip().rstrip(';')}\n)" for name in REPORTS
    )
    return out
