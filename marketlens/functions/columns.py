"""Column expressions used across the analyses. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.sources.schemas import MONEY, MONEY_TOTAL

SECONDS_PER_DAY = 86400.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a DATE (null stays null)."""
    return F.trunc(col_of(ts).cast("date"), "month")


def money(c: str | Column) -> Column:
    """A stored money amount as an exact two-decimal value."""
    return col_of(c).cast(MONEY)


def money_or_zero(c: str | Column) -> Column:
    return F.coalesce(money(c), F.lit(0).cast(MONEY))


def money_sum(c: str | Column) -> Column:
    """Exact sum of money, 0 for no rows, as DECIMAL(38,2)."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY_TOTAL)


def half_even(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals (Python's ``round``), as a DOUBLE."""
    return F.bround(col_of(c).cast("double"), digits)


def decimal_half_even(c: str | Column, digits: int = 2) -> Column:
    return F.bround(col_of(c), digits).cast(MONEY_TOTAL)


def money_average(total: str, count: str) -> Column:
    """``total`` over ``count``, half to even at two decimals, exact at any size; 0 for no count.

    Works in whole cents: twice the remainder decides against the count.
    """
    cents = F.expr(f"cast({total} * 100 as decimal(38,0))")
    n = F.col(count).cast("decimal(20,0)")
    size = F.abs(cents)
    rest = size % n
    whole = ((size - rest) / n).cast("decimal(38,0)")
    up = (2 * rest > n) | ((2 * rest == n) & (whole % 2 == 1))
    rounded = F.signum(cents).cast("int") * (whole + up.cast("int"))
    average = (rounded.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY_TOTAL)
    return F.when(F.col(count) > 0, average).otherwise(F.lit(0).cast(MONEY_TOTAL))


def round_count(c: str | Column) -> Column:
    """Round a forecast to a whole count: half to even, after cutting float noise at 1e-9."""
    return F.rint(F.round(col_of(c), 9))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (wall-clock timestamps, no zone)."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return micros / F.lit(SECONDS_PER_DAY * 1_000_000)


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """Estimated distinct count from a mergeable HLL sketch (Apache DataSketches).

    Small groups are counted exactly (the sketch keeps a list, then a set, before it
    switches to 2**lg_k registers); with lg_k 14 larger counts carry about 0.8% relative
    standard error. Partial sketches merge across partitions, so no distinct step runs.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col_of(c), lg_k)).cast("long")


def null_safe_keys(left: str, right: str, keys: Sequence[str]) -> Column | None:
    """Join condition matching ``keys`` of two aliased frames, nulls equal to nulls."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


# ---------------------------------------------------------------- text formatting


def brl(c: str | Column) -> Column:
    """Money as 'BRL 1,234.50'."""
    return F.concat(F.lit("BRL "), F.format_number(col_of(c).cast("decimal(38,2)"), 2))


def thousands(c: str | Column) -> Column:
    """A count with thousands separators."""
    return F.format_number(col_of(c).cast("long"), 0)


def percent(c: str | Column, digits: int = 1) -> Column:
    """A share as a percentage with ``digits`` decimals, e.g. 0.0812 -> '8.1%'.

    Ties are those of the share's decimal form and go to the even digit.
    """
    exact = col_of(c).cast("double").cast("decimal(30,18)") * 100
    return F.concat(F.format_number(F.bround(exact, digits), digits), F.lit("%"))


def short_decimal(c: str | Column) -> Column:
    """Shortest decimal text of a double: 12.5 stays '12.5', 4.0 is '4.0'."""
    return col_of(c).cast("double").cast("string")


def year_month(c: str | Column) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")


# Every Unicode white-space character and the four ASCII separators.
_BLANKS = "".join(map(chr, [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                            0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_FENCE = "```"


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind (spaces, tabs, newlines, Unicode)."""
    return F.btrim(col_of(c), F.lit(_BLANKS))


def strip_json_fence(c: str | Column) -> Column:
    """Trim, drop a leading ``` or ```json fence and a trailing ```, trim again."""
    text = strip_ws(c)
    opening = F.when(text.startswith(f"{_FENCE}json"), 7).when(text.startswith(_FENCE), 3).otherwise(0)
    text = F.substr(text, opening + 1)
    closing = F.when(text.endswith(_FENCE), 3).otherwise(0)
    return strip_ws(F.substr(text, F.lit(1), F.length(text) - closing))
