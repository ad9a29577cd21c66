"""SQL statements of what queries return, kept beside the operators.

Each file under operators/sql states, in DuckDB SQL over the landed tables
(registered as views under their table names), what one query returns with
its default parameters. Tests run both and compare.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "operators" / "sql"


def names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
