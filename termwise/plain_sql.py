"""Load the DuckDB reference queries stored in ``.sql`` files alongside the jobs.

The queries share no code with the jobs and ignore scale, so tests use them as an independent check of job output.
Each file declares its dependencies in a ``-- uses:`` comment and queries them as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
        ),
        name,
    ]


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
