"""DuckDB statements that state what the jobs return, for testing.

Each ``sql/<name>.sql`` file computes the result of the job of that name
from the base tables, registered as views under their own names.  A file
that reads one of the ``SHARED`` statements by name gets it as a leading common
table expression.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
TYPED = "typed_ledger"
SHARED = [TYPED, "resent_file_report", "location_label_map", "clean_ledger_publish", "ledger_quarantine"]


def read_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def oracle_query(name: str) -> str:
    """The full DuckDB statement for ``name``, with the statements it reads."""
    body = read_sql(name)
    read = [f"{s} AS (\n{oracle_query(s)}\n)" for s in SHARED if s != name and s in body]
    if not read:
        return body
    if body[:4].upper() == "WITH":
        return f"WITH {', '.join(read)},{body[4:]}"
    return f"WITH {', '.join(read)}\n{body}"


def oracle_names() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != TYPED)
