"""Reference SQL definitions of the queries, run in DuckDB against the source tables.

Each definition lives in a ``sql`` directory next to the code it describes and favors clarity over
performance. The tests compare Spark job output against them. An optional first line,
``-- uses: a, b``, declares other definitions that the statement references as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = Path(__file__).parent.glob(f"**/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                if dependency.strip() not in ctes:
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
