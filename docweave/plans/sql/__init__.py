"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``.sql`` file here states, in plain SQL over the raw exports, what one
job computes.  The tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def over_typed_rows(name: str) -> str:
    """The text of ``<name>.sql``, whose statement goes on from the good rows of
    every export, named ``typed_client``, ``typed_loan`` and so on."""
    exports = ("district", "client", "disp", "card", "account", "loan", "order", "trans")
    typed = ",\n".join(f"typed_{e} AS (\n{load(f'typed_fin_{e}')})" for e in exports)
    return f"WITH RECURSIVE {typed}\n{load(name)}"
