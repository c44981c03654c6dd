"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` holds one SELECT over the raw tables, registered as views
under their names; it is run after the shared definitions in
``_prelude.sql``.  The test-suite compares the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def with_definitions(body: str) -> str:
    """A SELECT over the shared definitions as a complete statement."""
    return (_HERE / "_prelude.sql").read_text() + "\n" + body


def reference_sql(name: str) -> str:
    return with_definitions((_HERE / f"{name}.sql").read_text())
