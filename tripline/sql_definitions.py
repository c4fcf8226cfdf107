"""Reference queries that define each job's expected output in DuckDB SQL over the input tables.

Each job with an exact result has a file of the same name in the ``sql`` folder next to its code,
and the tests compare their results. The SQL is written for clarity, not for scale. CTEs shared by
several jobs are in ``operators/sql``. A file declares its dependencies in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_job_sql() -> dict[str, str]:
    """Build one SQL statement per job, requiring only the input tables and a UTC session."""
    job_queries = _read_sql_files("plans") | _read_sql_files("streaming")
    queries = job_queries | _read_sql_files("operators")
    return {name: _build_statement(name, queries) for name in sorted(job_queries)}


def _read_sql_files(package: str) -> dict[str, str]:
    folder = files(f"tripline.{package}") / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }


def _build_statement(name: str, queries: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})" for cte in _resolve_dependencies(name, queries)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, queries: dict[str, str]) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by ``name``."""
    deps = [
        dep for line in _USES_PATTERN.findall(queries[name]) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(cte for dep in deps for cte in _resolve_dependencies(dep, queries)),
                name,
            ]
        )
    )
