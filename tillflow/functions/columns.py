"""Column expressions with the exact semantics the retail jobs rely on.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of money values in the feeds. Prices and discounts carry two,
# so quantity x price x (1 - discount) is exact at four.
PRICE_SCALE = 2
MONEY_SCALE = 4

_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: Column | str) -> Column:
    """Read ``YYYY-MM-DD`` text as a date; NULL for NULL or any other form.

    The shape check rejects forms the date parser would otherwise accept
    (signed or five-digit years, single-digit fields, surrounding spaces), and
    ``try_to_date`` turns impossible dates such as Feb 30 into NULL instead of
    failing the job under ANSI mode.
    """
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def net_amount(quantity: Column | str, price: Column | str, discount: Column | str) -> Column:
    """quantity x price x (1 - discount) in doubles, left to right, unrounded.

    NULL when any input is NULL; negative quantities (returns) give negative
    amounts.
    """
    return _col(quantity).cast("double") * _col(price) * (F.lit(1.0) - _col(discount))


def exact_sum(value: Column | str, scale: int = MONEY_SCALE, wide: bool = False) -> Column:
    """Sum of decimal-valued doubles that does not depend on row order.

    Each value is scaled to a whole number of units of 10^-scale, summed as a
    long (exact and associative, so any partitioning gives the same bits) and
    only then turned back into a double. NULLs are skipped; the sum of no
    values is NULL. ``wide`` sums as decimal(38, 0) instead, for table-wide
    totals that could outgrow a long.
    """
    units = money_units(value, scale)
    if wide:
        units = units.cast("decimal(38,0)")
    return from_units(F.sum(units).cast("double"), scale)


def money_units(value: Column | str, scale: int = MONEY_SCALE) -> Column:
    """A decimal-valued double as a whole number of 10^-scale units (a long)."""
    return F.round(_col(value) * F.lit(float(10**scale))).cast("long")


def from_units(units: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Back from whole 10^-scale units to a double."""
    return _col(units) / F.lit(float(10**scale))


def exact_mean(value: Column | str, scale: int = PRICE_SCALE) -> Column:
    """Mean of decimal-valued doubles: the exact sum divided by the count."""
    return F.try_divide(exact_sum(value, scale), F.count(_col(value)))


def cents(x: Column | str) -> Column:
    """Round a double to cents the way the pricing rules require.

    The exact binary value of the double is rounded to the nearest cent (so
    1307.23 x 1.5 gives 1960.85 and 2648.75 x 1.5 gives 3973.12). Neither
    ``round`` nor ``bround`` does this: both first see a decimal form of the
    double. ``format_number`` with an explicit pattern works on the binary value.
    """
    return F.call_function("format_number", _col(x), F.lit("0.00")).cast("double")


def whole_half_even(x: Column | str) -> Column:
    """Round to a whole number, halves to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(x), 0).cast("long")
