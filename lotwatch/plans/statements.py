"""Reference implementations of the jobs in DuckDB SQL, used to verify the Spark results.

Each file in ``sql/`` is a single SELECT over the input tables and may reference other statements by file name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Return self-contained SQL statements keyed by name, with their dependencies inlined as CTEs."""
    paths = [
        path
        for folder in (SQL_FOLDER, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    ]
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        direct_deps = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return {name: direct_deps} | {
            node: deps
            for table in direct_deps
            for node, deps in build_dependency_graph(table).items()
        }

    def inline_dependencies(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in TopologicalSorter(build_dependency_graph(name)).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: inline_dependencies(name) for name in sql_by_name}
