"""Reference SQL queries stored alongside the jobs.

``<name>.sql`` is a DuckDB query over the input tables that defines the expected output of the job with that name. The
tests compare each job against its query. A ``-- uses: a, b`` line makes other queries available as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parents[1].rglob("*.sql")
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = re.findall(
        r"\w+",
        " ".join(re.findall(r"^-- uses:(.*)", _load_sql_files()[name], re.MULTILINE)),
    )
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
