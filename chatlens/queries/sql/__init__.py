"""Reference DuckDB SQL for the jobs' expected results, over views named after the tables.

Each file is named after its job. A `$name` placeholder expands to the contents of shared/name.sql.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def load_expected_sql(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Return the fully expanded query for each .sql file in the directory, keyed by job name."""
    shared = {
        path.stem: path.read_text().strip()
        for path in (_SQL_DIR / "shared").glob("*.sql")
    }

    def expand(sql: str) -> str:
        expanded = Template(sql).safe_substitute(shared)
        return sql if expanded == sql else expand(expanded)

    return {
        path.stem: expand(path.read_text()) for path in sorted(sql_dir.glob("*.sql"))
    }
