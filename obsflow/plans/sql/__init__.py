"""Independent DuckDB reference queries that the tests compare with each job's output.

Each file is named after its job and references tables by name. It may also reference the CTEs
in ``shared/`` by their file names.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statement(path: Path) -> str:
    """Read a SQL file and prepend the shared CTEs it depends on."""
    shared_sql = {
        file.stem: file.read_text("utf-8")
        for file in (SQL_DIR / "shared").glob("*.sql")
    }
    ctes = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_sql and name not in ctes:
                collect_ctes(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    query = path.read_text("utf-8")
    collect_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


def load_statements(folder: Path = SQL_DIR) -> dict[str, str]:
    """Load every SQL file in ``folder``, keyed by job name."""
    return {path.stem: load_statement(path) for path in sorted(folder.glob("*.sql"))}
