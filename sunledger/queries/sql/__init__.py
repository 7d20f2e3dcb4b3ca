"""Reference implementations of the queries, as single-node SQL in DuckDB's dialect.

The statements favour clarity over performance, and the tests compare the Spark results against
them. They read the warehouse tables by name. A first line ``-- uses: a, b`` declares dependencies, so a
statement can also read the results of ``a.sql`` and ``b.sql`` by name. ``${a}`` inlines ``a.sql`` as a
subquery, for statements that redefine one of its input tables.
"""

import re
from importlib import resources
from string import Template


def build_sql(name: str) -> str:
    """Build the statement in ``<name>.sql``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in _resolve_dependency_order(name)
    )
    template = Template(f"WITH {ctes}\nSELECT * FROM {name}")
    return template.safe_substitute(
        {
            identifier: f"({build_sql(identifier)})"
            for identifier in template.get_identifiers()
        }
    )


def has_sql_file(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependency_order(name: str) -> list[str]:
    uses_match = re.match(r"-- uses: (.+)", _read_sql_file(name))
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependency_order(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
