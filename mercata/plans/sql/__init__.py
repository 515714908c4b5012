"""Reference SQL of the reports, for DuckDB over the raw tables.

Each ``<report>.sql`` file beside this module states, as plain joins over
the raw tables (registered as views under their names), what the report of
the same name returns.  The tests run it in DuckDB and compare it with the
Spark job, which is built very differently (day calendars, weighted
aggregates), so the two check each other.

``clean.sql`` holds shared named subqueries (the clean tables and the
sales); a report uses them by name and :func:`reference_sql` prepends the
ones it needs as a ``WITH`` clause.  A few short macros keep the parsing
and rounding rules identical everywhere:

* ``T(x)`` trim spaces and upper-case (``ß`` to ``SS``, as Unicode does);
  ``L(x)`` trim and lower-case;
* ``N(x)`` / ``SN(x)`` a number or NULL, after trimming / deleting spaces;
  ``D(x)`` a valid zero-padded ``YYYY-MM-DD`` date or NULL;
* ``EX(x)`` exact decimal; ``R2(x)`` / ``R0(x)`` round half away from zero;
* ``R2DIV(a, b)`` / ``R0DIV(a, b)`` the exact quotient rounded half away
  from zero (NULL when ``b`` is 0 or NULL), computed on integers because
  DuckDB divides decimals in floating point.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent

NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
SCALE = "10000000000"


def _ratio(a: str, b: str, places: int) -> str:
    """Exact ``a / b`` rounded half away from zero to 0 or 2 places, as DOUBLE."""
    k = 10**places
    ia = f"CAST(abs(CAST({a} AS DECIMAL(38,10))) * {SCALE} AS HUGEINT)"
    ib = f"CAST(abs(CAST({b} AS DECIMAL(38,10))) * {SCALE} AS HUGEINT)"
    return (
        f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 OR ({a}) IS NULL THEN NULL ELSE "
        f"sign(CAST({a} AS DOUBLE)) * sign(CAST({b} AS DOUBLE)) * "
        f"CAST(((2 * {k} * {ia} + {ib}) // (2 * {ib})) AS DOUBLE) / {k} END)"
    )


MACROS = {
    "T": lambda x: f"upper(replace(trim({x}, ' '), 'ß', 'SS'))",
    "L": lambda x: f"lower(trim({x}, ' '))",
    "N": lambda x: (
        f"(CASE WHEN regexp_full_match(trim({x}, ' '), '{NUMBER}') "
        f"THEN CAST(trim({x}, ' ') AS DOUBLE) END)"
    ),
    "SN": lambda x: MACROS["N"](f"replace({x}, ' ', '')"),
    "D": lambda x: (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
    ),
    "EX": lambda x: f"CAST({x} AS DECIMAL(38,10))",
    "R2": lambda x: f"CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)",
    "R0": lambda x: f"CAST(round(CAST({x} AS DECIMAL(38,10)), 0) AS DOUBLE)",
    "R2DIV": lambda a, b: _ratio(a, b, 2),
    "R0DIV": lambda a, b: _ratio(a, b, 0),
}
_CALL = re.compile(r"(?<![A-Za-z0-9_])(" + "|".join(sorted(MACROS, key=len, reverse=True)) + r")\(")


def _split_args(text: str, start: int) -> tuple[list[str], int]:
    """Arguments of a call whose '(' is at ``start - 1``; returns them and the end index."""
    depth, args, cur, i, quote = 0, [], [], start, False
    while i < len(text):
        ch = text[i]
        if ch == "'":
            quote = not quote
        elif not quote and ch == "(":
            depth += 1
        elif not quote and ch == ")":
            if depth == 0:
                args.append("".join(cur))
                return [a.strip() for a in args], i + 1
            depth -= 1
        elif not quote and ch == "," and depth == 0:
            args.append("".join(cur))
            cur = []
            i += 1
            continue
        cur.append(ch)
        i += 1
    raise ValueError("unbalanced macro call")


def expand(text: str) -> str:
    """Expand the macros, innermost arguments first."""
    out, pos = [], 0
    while True:
        m = _CALL.search(text, pos)
        if not m:
            out.append(text[pos:])
            return "".join(out)
        args, end = _split_args(text, m.end())
        out.append(text[pos:m.start()])
        out.append(MACROS[m.group(1)](*[expand(a) for a in args]))
        pos = end


@cache
def shared_subqueries() -> dict[str, str]:
    """Named subqueries of ``clean.sql`` (``-- name: x`` headers), in file order."""
    parts: dict[str, str] = {}
    name = None
    for line in (HERE / "clean.sql").read_text().splitlines():
        header = re.match(r"--\s*name:\s*(\w+)", line)
        if header:
            name = header.group(1)
            parts[name] = ""
        elif name:
            parts[name] += line + "\n"
    return {k: v.strip() for k, v in parts.items()}


def _needed(text: str, shared: dict[str, str]) -> list[str]:
    found: list[str] = []

    def visit(body: str) -> None:
        for name, sub in shared.items():
            if name not in found and re.search(rf"(?<![A-Za-z0-9_]){name}(?![A-Za-z0-9_])", body):
                visit(sub)
                if name not in found:
                    found.append(name)

    visit(text)
    order = list(shared)
    return sorted(found, key=order.index)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "clean")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement stating what report ``name`` returns."""
    lines = (HERE / f"{name}.sql").read_text().strip().rstrip(";").splitlines()
    body = "\n".join(line for line in lines if not line.lstrip().startswith("--"))
    shared = shared_subqueries()
    needed = _needed(body, shared)
    if needed:
        ctes = ",\n".join(f"{n} AS (\n{shared[n]}\n)" for n in needed)
        if re.match(r"(?is)^\s*WITH\s", body):
            body = f"WITH {ctes},\n" + re.sub(r"(?is)^\s*WITH\s", "", body, count=1)
        else:
            body = f"WITH {ctes}\n{body}"
    return expand(body)
