"""Reference SQL of the queries, for differential tests against DuckDB.

Each query that can be stated in plain SQL has a ``<name>.sql`` file next to
the module that implements it.  A file holds one SELECT over the base tables
and over other named queries, listed on a ``-- uses:`` line; ``reference_sql``
inlines those as CTEs in dependency order.  ``${param}`` placeholders (``$$`` for a literal dollar) take the
same defaults as the Python functions.
"""

from __future__ import annotations

import string
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_DIRS = [_ROOT / "operators", _ROOT / "plans", _ROOT / "streaming"]

DEFAULT_PARAMS = {
    "answered_since": "DATE '2021-12-24'",
    "failed_since": "DATE '2021-12-24'",
    "canceled_since": "DATE '2022-03-01'",
    "feedback_since": "DATE '2022-01-20'",
    "regular_display_from": "DATE '2022-03-07'",
    "start": "DATE '0001-01-01'",
    "end": "DATE '9999-12-31'",
    "keyword": "'many'",
    "question_prefix": "'https://cms.example/question/'",
    "messenger_prefix": "'https://chat.example/c/'",
    "app_prefix": "'https://cms.example/app/sessions?user='",
    "user": "'0'",
    "k": "20",
}


def sql_path(name: str) -> Path:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for d in _DIRS for p in d.glob("*.sql"))


def _read(name: str) -> tuple[list[str], str]:
    text = sql_path(name).read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:") :].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def reference_sql(name: str, **params: str) -> str:
    """Self-contained SQL for ``name`` with its dependencies inlined."""
    order: list[str] = []
    bodies: dict[str, str] = {}

    def visit(n: str) -> None:
        if n in bodies:
            return
        uses, body = _read(n)
        bodies[n] = body
        for u in uses:
            visit(u)
        order.append(n)

    visit(name)
    values = {**DEFAULT_PARAMS, **params}
    ctes = [f"{n} AS (\n{bodies[n]}\n)" for n in order[:-1]]
    main = bodies[name]
    if ctes and main.upper().startswith("WITH "):
        # The query has CTEs of its own: continue the same WITH list.
        text = "WITH " + ",\n".join(ctes) + ",\n" + main[len("WITH ") :]
    else:
        text = ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main
    return string.Template(text).substitute(values)
