"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<name>.sql`` reads the tables as views named after them. A file may use
``{parsed_reports}``, ``{voyage_days}``, ``{latest_reports}`` or ``{features}``;
these are replaced by the SQL of that intermediate table.
"""

from __future__ import annotations

from importlib import resources

_PARTS = ("parsed_reports", "voyage_days", "latest_reports", "features")


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with its intermediate tables inlined."""
    text = _raw(name)
    for _ in range(len(_PARTS)):
        for part in _PARTS:
            token = "{" + part + "}"
            if token in text:
                text = text.replace(token, _raw(part))
    return text
