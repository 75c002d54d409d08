"""Reference SQL for the table-level queries, as DuckDB text.

Each ``sql/<query>.sql`` file states, in plain SQL over views named after the
tables, what the query of the same name returns. Files build on a shared
prelude of common table expressions (the parsed events and timeline); one
whose first line is ``-- uses: store_prelude`` also gets the merged store.
A file that begins with a comma adds its own expressions after them. Tests run these
statements in DuckDB and compare them with the Spark queries.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PRELUDE = "events_prelude"
_STORE_PRELUDE = "store_prelude"
_USES_STORE = "-- uses: store_prelude"
# Queries that estimate what their statement counts exactly.
ESTIMATES = {"weekly_url_visitors"}
# Queries that return a pseudonym where their statement has the client's address.
PSEUDONYMS = {"anonymized_log_export"}


@cache
def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Queries that return exactly what their reference statement does."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem not in {_PRELUDE, _STORE_PRELUDE} | ESTIMATES | PSEUDONYMS)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    body = _read(name).strip()
    if body.upper().startswith("WITH"):
        return body
    prelude = _read(_PRELUDE).rstrip()
    if body.startswith(_USES_STORE):
        body = body[len(_USES_STORE):].strip()
        prelude = prelude + "\n" + _read(_STORE_PRELUDE).strip()
    return prelude + "\n" + body
