"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each file `<query>.sql` in this folder holds one query over the raw tables registered
as views under their own names; `gold_chain.sql` holds the shared common table
expressions (bronze state, staged, silver and gold layers) that the queries build on, and
`previous_state.sql` the same detection layers over the bronze table as the previous
sync left it (the previous sensor-fact state of the incremental build).
The SQL is written naively (for example the nearest reading as a plain range join), so
it checks the Spark formulation independently.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


_SHARED = {"gold_chain", "previous_state"}


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _SHARED)


def reference_sql(name: str) -> str:
    """The full SQL of a query: shared layers first, then the query's own text. A query
    whose text mentions `-- include: previous_state` also gets the previous state's layers."""
    body = (_HERE / f"{name}.sql").read_text()
    if "-- standalone" in body:
        return body
    parts = [(_HERE / "gold_chain.sql").read_text()]
    if "-- include: previous_state" in body:
        parts.append((_HERE / "previous_state.sql").read_text())
    parts.append(body)
    return "\n".join(parts)
