"""Reference SQL: what each report computes, stated as plain DuckDB SQL.

The ``.sql`` files in this folder restate the jobs in the most direct form
(correlated subqueries, self-joins, QUALIFY) over the staging tables, which
must be registered as views under their staging names. They serve as an
independent check of the Spark plans. Three shorthands keep them readable and
are expanded before use: ``pdate(x)``, ``pnum(x)`` and ``fx(currency, rate)``
apply the same parsing rules as the warehouse.
"""

from __future__ import annotations

import re
from pathlib import Path

from tenderlake.functions.segments import SEGMENT_NAMES

HERE = Path(__file__).parent

_ARG = r"([A-Za-z_][A-Za-z0-9_.]*)"
_PDATE = re.compile(rf"\bpdate\({_ARG}\)")
_PNUM = re.compile(rf"\bpnum\({_ARG}\)")
_FX = re.compile(rf"\bfx\({_ARG},\s*{_ARG}\)")

NUMBER_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _pnum(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{NUMBER_REGEX}') THEN TRY_CAST({x} AS DOUBLE) END)"


def _pdate(x: str) -> str:
    return (
        f"(COALESCE(TRY_STRPTIME(LEFT({x}, 10), '%Y-%m-%d'), "
        f"TRY_STRPTIME(LEFT({x}, 10), '%Y/%m/%d'), TRY_STRPTIME({x}, '%d/%m/%Y'))::DATE)"
    )


def _fx(cur: str, rate: str) -> str:
    return f"(CASE WHEN {cur} = 'CRC' THEN 1.0 ELSE {_pnum(rate)} END)"


def expand(sql: str) -> str:
    """Replace the parsing shorthands with plain DuckDB expressions."""
    sql = _FX.sub(lambda m: _fx(m.group(1), m.group(2)), sql)
    sql = _PDATE.sub(lambda m: _pdate(m.group(1)), sql)
    return _PNUM.sub(lambda m: _pnum(m.group(1)), sql)


def _segment_cte() -> str:
    rows = ",\n        ".join(
        "({}, '{}')".format(k, v.replace("'", "''")) for k, v in sorted(SEGMENT_NAMES.items())
    )
    return f"segment_names(segment, segment_name) AS (VALUES\n        {rows})"


def warehouse_prelude() -> str:
    """The WITH clause defining the six warehouse tables."""
    body = (HERE / "warehouse_tables.sql").read_text()
    head, _, rest = body.partition("WITH\n")
    return "WITH\n" + _segment_cte() + ",\n" + rest.rstrip()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "warehouse_tables")


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for the report ``name`` over the staging views."""
    query = (HERE / f"{name}.sql").read_text().strip()
    lines = [ln for ln in query.splitlines() if not ln.lstrip().startswith("--")]
    query = "\n".join(lines).strip()
    joiner = "\n" if query.upper().startswith("SELECT") else ",\n"
    return expand(warehouse_prelude() + joiner + query)
