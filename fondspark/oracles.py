"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement runs over the catalogue tables registered as views under their
table names.  The statements live in ``.sql`` files beside the code they
describe; this module only loads them by name.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
