"""DataFrame-to-DataFrame operators: loading rules and the reports of each record system."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def report_sql(name: str) -> str:
    """Plain SQL stating what report ``name`` returns, over tables registered by name.

    Written independently of the Spark code and used to check it on small data.
    """
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def report_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
