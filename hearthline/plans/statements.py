"""Load the DuckDB reference statements in `sql/`, which define expected query results independently of Spark.

A file declares its dependencies on its first line, for example `-- uses: clean_survey, clean_index`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement, with dependencies as CTEs, over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_steps(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies, keyed by name with dependencies first."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.match(sql)
    dependencies = (
        [_resolve_sql_steps(dependency) for dependency in uses_match[1].split(", ")]
        if uses_match
        else []
    )
    return {
        **{cte_name: body for ctes in dependencies for cte_name, body in ctes.items()},
        name: sql,
    }
