"""Reference SQL (DuckDB dialect) stating what several operators return.

Each file computes one operator's result over the source tables registered
as views under their own names. They serve as independent checks of the
Spark operators and are not used to compute anything.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text for `name` (the file `<name>.sql` in this folder)."""
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
