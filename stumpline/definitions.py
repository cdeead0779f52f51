"""Reference implementations of the jobs and reports in plain DuckDB SQL.

Each query lives in ``sql/NAME.sql`` next to its Spark implementation. The queries
favour clarity over speed, and the tests compare the Spark results against them.
A query can reference another by name. The directive ``-- with TABLE as NAME``
substitutes query ``NAME`` for ``TABLE`` in the query and all its dependencies.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_ALIAS_PATTERN = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load all queries by name, each with its dependencies included as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }
    return {name: _build_query_with_ctes(name, queries) for name in queries}


def _build_query_with_ctes(name: str, queries: Mapping[str, str]) -> str:
    aliases = _TABLE_ALIAS_PATTERN.findall(queries[name])
    queries = {
        **queries,
        **{table: f"SELECT * FROM {source}\n" for table, source in aliases},
    }

    def resolve_dependencies(cte: str) -> list[str]:
        references = [
            ref
            for ref in _TABLE_REFERENCE_PATTERN.findall(queries[cte])
            if ref in queries
        ]
        return [
            *dict.fromkeys(
                dep for ref in references for dep in resolve_dependencies(ref)
            ),
            cte,
        ]

    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})" for cte in resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
