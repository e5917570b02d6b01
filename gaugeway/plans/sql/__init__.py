"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each file is named after the query or shared view it computes, and may reference other files by
name. The tests compare the Spark query results against these definitions.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names(package: str = __name__) -> set[str]:
    """Return the names of the queries and shared views defined in ``package``."""
    return {f.name[:-4] for f in files(package).iterdir() if f.name.endswith(".sql")}


def load_query_sql(name: str, package: str = __name__) -> str:
    """Return the SQL for ``name`` as a single statement, with its dependencies as CTEs.

    Files in another ``package`` may reference the ones defined here.
    """
    package_by_name = dict.fromkeys(names(), __name__) | dict.fromkeys(
        names(package), package
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (
            files(package_by_name[cte_name])
            .joinpath(f"{cte_name}.sql")
            .read_text(encoding="utf-8")
        )
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in package_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
