"""Column expressions for rounding, exact means and guarded ratios.

Means and sums of rates are computed in exact decimal arithmetic: each double
is cast to the decimal it prints as, summed without error and divided once.
A floating-point average depends on the order in which partial sums meet,
which differs from run to run on a cluster, and can round a value that is not
a tie to the wrong side at very large group sizes.  The exact form gives the
same answer however the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for 20 integer digits (sums of money over billions of rows) and
# 18 fraction digits (every digit a stored rate carries).
EXACT = "decimal(38,18)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum_text(name: str) -> str:
    """SQL for the exact sum of a column.

    Values with up to nine decimals, as nearly all are, are added as whole
    billionths, in two parts that no number of rows can overflow.  Only the
    others are added as wide decimals, which takes several times as long.
    """
    x = "CAST(`{}` AS DOUBLE)".format(name.replace("`", "``"))
    units = f"RINT({x} * 1e9D)"
    whole = f"(ABS({units}) < 1e15D AND {units} / 1e9D = {x})"
    high = f"SUM(CASE WHEN {whole} THEN SHIFTRIGHT(CAST({units} AS BIGINT), 20) END)"
    low = f"SUM(CASE WHEN {whole} THEN CAST({units} AS BIGINT) & 1048575 END)"
    rest = f"SUM(CASE WHEN NOT {whole} THEN CAST({x} AS {EXACT}) END)"
    billionths = (
        f"(CAST(COALESCE({high}, 0) AS DECIMAL(19,0)) * CAST(1048576 AS DECIMAL(7,0))"
        f" + CAST(COALESCE({low}, 0) AS DECIMAL(18,0)))"
    )
    total = (
        f"CAST({billionths} * CAST(0.000000001 AS DECIMAL(9,9)) AS DECIMAL(37,18))"
        f" + CAST(COALESCE({rest}, 0) AS DECIMAL(37,18))"
    )
    return f"CASE WHEN COUNT({x}) > 0 THEN CAST({total} AS {EXACT}) END"


def exact_sum(name: str) -> Column:
    """Sum of a column as an exact decimal; null when every value is null."""
    return F.expr(_sum_text(name))


def exact_mean(name: str) -> Column:
    """Mean of the non-null values as an exact decimal; null without values."""
    return F.expr(f"({_sum_text(name)}) / COUNT(`{name}`)")


# Whole counts as narrow decimals, so a ratio of two keeps 14 fraction digits
# (Spark cuts the scale of a decimal quotient when its operands are wide).
COUNT = "decimal(20,0)"
# Means and ratios of rates, narrow enough for products and quotients to keep
# at least nine fraction digits.
RATE = "decimal(24,18)"


def to_double(c) -> Column:
    return col(c).cast("double")


def round_to(c, places: int) -> Column:
    """Round half away from zero to ``places`` decimals and return a double.

    On a double input Spark rounds the decimal the double prints as, so a
    printed tie such as 0.00785 rounds up; on a decimal input it is exact.
    """
    return F.round(col(c), places).cast("double")


def round_even_to(c, places: int) -> Column:
    """Round half to even to ``places`` decimals and return a double.

    Used where the measure is defined by array-library rounding, which sends
    an exact tie of a mean to the even neighbour.
    """
    return F.bround(col(c), places).cast("double")


# Veltkamp splitting constant (2**27 + 1) for exact products of doubles.
_SPLITTER = 134217729.0


def _split_const(v: float):
    c = _SPLITTER * v
    hi = c - (c - v)
    return hi, v - hi


def _double(v: float) -> str:
    """A SQL double literal holding exactly ``v`` (repr round-trips)."""
    return f"CAST('{v!r}' AS DOUBLE)"


def round_half_even(name: str, places: int) -> Column:
    """Round double column ``name`` the way Python's ``round(x, places)`` does.

    The decision uses the exact binary value of ``x * 10**places`` (a
    two-product: rounded product plus its exact error, from native double
    arithmetic), so 2.135, stored just below 2.135, rounds to 2.13; an
    exact binary tie rounds to even.  Per-post measures are defined with this
    rounding, and later measures build on the rounded values.

    Exact while ``|x| * 10**places`` is below 2**52 (for two places, amounts
    below 4.5e13); beyond that the rounded product has no fraction left and
    the result may differ from Python's in the last binary place.

    The expression is written as one SQL text, so building it costs a single
    call into the JVM however many measures a plan rounds.
    """
    scale = float(10**places)
    ph, pl = _split_const(scale)
    x = "CAST(`{}` AS DOUBLE)".format(name.replace("`", "``"))
    prod = f"({x} * {_double(scale)})"
    down = f"CAST(FLOOR({prod}) AS DOUBLE)"
    # Veltkamp split of x into a high and a low half.
    c = f"({_double(_SPLITTER)} * {x})"
    xh = f"({c} - ({c} - {x}))"
    xl = f"({x} - {xh})"
    err = (
        f"((({xh} * {_double(ph)} - {prod}) + {xh} * {_double(pl)} "
        f"+ {xl} * {_double(ph)}) + {xl} * {_double(pl)})"
    )
    # Only a product that is exactly an integer and a half needs its rounding
    # error; every other row is settled by rint alone.  The tie test adds .5
    # to the floor (exact below 2**52) rather than subtracting the floor,
    # which is inexact for products between -1 and 0.
    tie = f"({prod} = {down} + {_double(0.5)} AND ABS({prod}) < {_double(2.0**52)})"
    return F.expr(
        f"(CASE WHEN {tie} THEN (CASE WHEN {err} > 0 THEN {down} + {_double(1.0)} "
        f"WHEN {err} < 0 THEN {down} ELSE rint({prod}) END) "
        f"ELSE rint({prod}) END) / {_double(scale)}"
    )


def with_rounded(df, columns: dict, rounding=None):
    """Add columns ``name: (expression, places)`` rounded like Python's ``round``.

    Each unrounded value is computed once in its own projection and the
    rounding reads that column, so the expression is not repeated inside
    the rounding arithmetic.
    """
    rounding = rounding or round_half_even
    tmp = {f"__raw_{name}": expr for name, (expr, _) in columns.items()}
    out = df.withColumns(tmp)
    out = out.withColumns(
        {name: rounding(f"__raw_{name}", places) for name, (_, places) in columns.items()}
    )
    return out.drop(*tmp)


def round_scaled_even(c, places: int) -> Column:
    """Round as array libraries do: ``rint(x * 10**places) / 10**places``."""
    scale = float(10**places)
    return F.rint(to_double(c) * F.lit(scale)) / F.lit(scale)


def ratio(num, den) -> Column:
    """``num / den`` as a double, null when ``den`` is zero or either is null."""
    return F.try_divide(to_double(num), to_double(den))


def ratio_if_positive(num, den, otherwise=None) -> Column:
    """``num / den`` when ``den > 0``; else ``otherwise`` (a literal or null)."""
    d = col(den)
    alt = F.lit(otherwise) if not isinstance(otherwise, Column) else otherwise
    return F.when(d > 0, to_double(num) / to_double(d)).otherwise(alt)


def nan_to_null(c) -> Column:
    """Turn a floating NaN into null so that comparisons treat it as missing."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)


def pct_of_rows(condition: Column, places: int = 1) -> Column:
    """``round(100 * rows meeting condition / rows, places)`` for a group."""
    hits, rows = F.count_if(condition), F.count(F.lit(1))
    # Whole numbers only: half a unit is added before the division cuts.
    units = F.call_function("div", hits * (200 * 10**places) + rows, rows * 2)
    return units / F.lit(float(10**places))
