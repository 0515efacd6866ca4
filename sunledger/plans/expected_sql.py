"""DuckDB statements that say independently what the queries return, for the tests to compare.

Each lies beside its query as ``<query>.sql``, and can use the views of ``prepared_inputs.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_PREPARED_INPUTS_PATH = Path(__file__).with_name("prepared_inputs.sql")


def with_prepared_inputs(statement: str) -> str:
    return f"{_PREPARED_INPUTS_PATH.read_text()}\nFROM (\n{statement}\n)"


def load_expected_sql(query: Callable) -> str | None:
    """The whole statement for a query, or ``None`` if SQL cannot state its result."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_prepared_inputs(path.read_text()) if path.exists() else None
