"""DuckDB SQL that states what some catalogue queries return.

Each ``<query>.sql`` file computes the same rows as the Spark job of that
name, over the tables registered as views under their own names.  Files may
start with ``-- uses: _records`` to build on the shared lookup-line prefix, and
may use ``{WS}`` for the white-space class the Spark side uses.  The tests
compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources

from shelfmark.functions.text import WHITESPACE

_PREFIX_MARK = "-- uses: "


def available() -> list[str]:
    """Names of the queries that have SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))


def load(name: str) -> str:
    """The complete SQL text for query ``name``."""
    return compose(resources.files(__name__).joinpath(f"{name}.sql").read_text())


def compose(text: str) -> str:
    """Resolve a SQL text's ``-- uses:`` line against the shared prefixes here."""
    first = text.splitlines()[0] if text else ""
    if first.startswith(_PREFIX_MARK):
        prefixes = [p.strip() for p in first[len(_PREFIX_MARK):].split(",")]
        body = "\n".join(text.splitlines()[1:])
        shared = [resources.files(__name__).joinpath(f"{p}.sql").read_text() for p in prefixes]
        text = _join_with_clauses(shared, body)
    return text.replace("{WS}", WHITESPACE)


def _join_with_clauses(shared: list[str], body: str) -> str:
    """Concatenate WITH-prefixes and a body that may itself start with ', name AS (...)'."""
    out = shared[0].rstrip()
    for extra in shared[1:]:
        lines = [ln for ln in extra.strip().splitlines() if not ln.startswith("--")]
        text = "\n".join(lines).lstrip()
        if not text.upper().startswith("WITH"):
            raise ValueError("a shared SQL prefix must be a WITH clause")
        out += "\n," + text[len("WITH"):]
    return out + "\n" + body.lstrip()
