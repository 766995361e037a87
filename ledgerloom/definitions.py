"""Reference SQL definitions for the reports and jobs.

Each package stores its definitions in its ``sql`` directory. They use the DuckDB dialect and query views named after
the input tables. They favour clarity over scalability, and the tests validate the Spark results against them. A
file declares its dependencies on other definitions in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def get_sql_definition(name: str) -> str:
    """Return the definition as a self-contained query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_definition(cte_name)
        for line in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _read_definition(name: str) -> str:
    for package in _PACKAGES:
        if (
            sql_file := files("ledgerloom") / package / "sql" / f"{name}.sql"
        ).is_file():
            return sql_file.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL definition named {name}")
