"""SQL text for generated expressions.

Bin and card expressions are long ``CASE`` chains; building them node by node
costs one Python-to-JVM call per node, so they are written as SQL text and parsed
once with ``F.expr``. Catalyst sees the same expression either way.
"""

from __future__ import annotations

import math


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """A DOUBLE literal (``D`` suffix), with infinities spelled as casts."""
    value = float(value)
    if math.isnan(value):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(value):
        return "CAST('Infinity' AS DOUBLE)" if value > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{value!r}D"


def clean_double(column: str) -> str:
    """The column as a double with NaN as NULL."""
    return f"nanvl(CAST({ident(column)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def parse_double(column: str) -> str:
    """Text parsed as a double (NULL when it is not a number), NaN as NULL."""
    return f"nanvl(try_cast({ident(column)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def clean_code(column: str) -> str:
    """Trimmed, upper-cased text; blank as NULL."""
    return f"NULLIF(upper(trim({ident(column)})), '')"


def in_list(value_sql: str, items: list[str]) -> str:
    return f"{value_sql} IN ({', '.join(string(i) for i in items)})"
