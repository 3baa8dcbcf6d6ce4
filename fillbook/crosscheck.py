"""DuckDB reference SQL for validating query results against a second engine.

Each ``<name>.sql`` file is stored next to the code it validates and references the input tables by
name. A ``-- uses: a, b as c`` directive includes ``a.sql`` and ``b.sql`` as the CTEs a and c.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_expected_sql(name: str, *extra_dirs: Path) -> str:
    """Load the SQL query ``name`` from this package or ``extra_dirs``, inlining its dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_cte(stem: str, alias: str | None = None) -> None:
        sql = sql_files[stem].read_text(encoding="utf-8")
        for directive in _USES_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(*dependency.split(" as "))
        statements.setdefault(alias or stem, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
