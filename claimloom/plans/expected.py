"""Reference implementations of the named queries, in plain DuckDB SQL over the raw tables.

The statements favor readability over scalability so that they are easy to review. The tests compare
each query's output with that of the statement of the same name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_expected_sql(*directories: Path) -> dict[str, str]:
    """Load every ``NAME.sql`` in the directories as a standalone statement, keyed by name.

    Dependencies declared in a file's ``-- uses:`` line are resolved transitively and prepended as CTEs.
    """
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for directory in directories
        for path in sorted(directory.glob("*.sql"))
    }
    direct_deps = {
        name: " ".join(re.findall(r"^-- uses: (.*)", sql, re.M)).split()
        for name, sql in sql_by_name.items()
    }
    topo_order = list(TopologicalSorter(direct_deps).static_order())

    def resolve_deps(name: str) -> set[str]:
        return set(direct_deps[name]).union(*map(resolve_deps, direct_deps[name]))

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{sql_by_name[dep]})"
            for dep in topo_order
            if dep in resolve_deps(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_statement(name) for name in sql_by_name}
