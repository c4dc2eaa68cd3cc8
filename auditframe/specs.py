"""Reference SQL specifications for queries with an exact expected result.

Each specification is stored in ``sql/<query name>.sql`` next to the query's module. It uses DuckDB
SQL over views named after the input tables. ``{{audit/candidate_pools}}`` includes that file as a
subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_LIBRARY = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def has_sql(query: Callable) -> bool:
    """Return whether a query has a SQL specification. Random samples and estimates do not."""
    return _get_sql_path(query).exists()


def sql_of(query: Callable) -> str:
    """Return a query's SQL specification as a single statement with all includes expanded."""
    return _expand_includes(_get_sql_path(query))


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def _expand_includes(sql_path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        package, name = match.groups()
        return (
            "(\n" + _expand_includes(_LIBRARY / package / "sql" / f"{name}.sql") + ")"
        )

    return _INCLUDE.sub(render_subquery, sql_path.read_text(encoding="utf-8"))
