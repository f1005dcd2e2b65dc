"""SQL text for literals, column names and literal-map lookups.

A column expression written as one SQL text is built with a single call into
the JVM, where the same expression assembled from column functions costs a
call per literal and operator.  Plans that carry many fixed lookups (rate
cards, funnel maps) or wide typed projections build noticeably faster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name(column: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + column.replace("`", "``") + "`"


def literal(value) -> str:
    """A SQL literal holding exactly ``value`` (text, number or None).

    Numbers become doubles through their shortest round-trip text, so the
    literal carries the same binary value as the Python float.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return f"CAST('{float(value)!r}' AS DOUBLE)"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def lookup(mapping, key: str) -> Column:
    """Exact lookup of column ``key`` in a literal map; null for an unlisted key.

    Numeric values are doubles, text values strings.
    """
    pairs = ", ".join(f"{literal(k)}, {literal(v)}" for k, v in mapping.items())
    return F.expr(f"try_element_at(map({pairs}), {name(key)})")
