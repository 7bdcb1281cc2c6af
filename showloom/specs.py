"""Executable specifications that define each query's expected result in DuckDB SQL.

Each specification is stored in `sql/<query name>.sql` next to the query's code. It favours readability over speed,
and the tests compare the Spark query against it. `{{other_name}}` includes the contents of another file.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether the named query has a SQL specification."""
    return name in _find_spec_files()


def load_spec(name: str) -> str:
    """Load a specification and expand its includes into one self-contained statement over the input tables."""
    sql = _find_spec_files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: load_spec(match[1]), sql)
