"""Plain-SQL definitions of the reports, for reference and for cross-checking results in DuckDB.

Each package keeps its definitions in a ``sql`` folder, one ``SELECT`` per file. A line such as
``-- uses: clean_movies, dated_films`` declares the other definitions that a file depends on.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    folders = (Path(__file__).parent, *extra_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions in the library."""
    return set(_find_sql_files())


def load_definition(name: str, *extra_folders: Path) -> str:
    """Return the definition ``name`` as a single query over the feed tables, with its dependencies as CTEs."""
    files = _find_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
