"""Reference implementations of the built-in queries in DuckDB SQL.

The statements are written for clarity, not for scale, and share no code with the Spark jobs. The
tests compare the results of both implementations.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_FILES = files(__name__)
_DECODED, _CHECKED = _SHARED = "decoded_log", "checked_log"


def load_statements() -> dict[str, str]:
    """Load the SQL statements by query name. They expect views named after the source tables."""
    names = sorted(
        file.name[:-4] for file in _SQL_FILES.iterdir() if file.name.endswith(".sql")
    )
    return {
        name: with_decoded_log(_read_sql(name)) for name in names if name not in _SHARED
    }


def with_decoded_log(statement: str) -> str:
    """Define ``raw_decoded``, ``raw_checked`` or ``enriched_decoded`` if the statement reads it."""
    checks_sql = _read_sql(_CHECKED) if "raw_checked" in statement else ""
    for log in ("raw", "enriched"):
        if f"{log}_decoded" in checks_sql + statement:
            return f"{_read_sql(_DECODED).replace('$LOG', log)}{checks_sql}SELECT * FROM (\n{statement})"
    return statement


def _read_sql(name: str) -> str:
    return (_SQL_FILES / f"{name}.sql").read_text(encoding="utf-8")
