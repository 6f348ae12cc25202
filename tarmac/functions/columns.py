"""Column expressions shared by the jobs.

Every function here returns a built-in Spark ``Column`` so the work stays in
the JVM, inside whole-stage code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.lookups import CARRIER_NAMES, MONTH_LABELS, UNKNOWN_CARRIER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero on the value's decimal text (1.005 -> 1.01).

    Spark's ``round`` rounds the shortest decimal text of a double with
    HALF_UP, which is what report figures need; ``bround`` would round to even.
    """
    return F.round(_col(c), places)


def parse_cancelled(c: Column | str) -> Column:
    """Read a cancelled flag delivered as text ('0', '1.00', 'NA', '') as int.

    The text is read as a decimal number and truncated toward zero; anything
    that is not a number (empty, NA, NaN) becomes null instead of failing.
    """
    return _col(c).try_cast("decimal(38,10)").try_cast("int")


def carrier_name(c: Column | str) -> Column:
    """Display name of a carrier code; unknown or null codes give 'Unknown Carrier'."""
    names = F.create_map(*[F.lit(x) for x in chain.from_iterable(CARRIER_NAMES.items())])
    return F.coalesce(F.try_element_at(names, _col(c)), F.lit(UNKNOWN_CARRIER))


def known_carrier(c: Column | str) -> Column:
    """True when the code is exactly one of the named carriers (null is not)."""
    return F.coalesce(_col(c).isin(list(CARRIER_NAMES)), F.lit(False))


def normalized_text(c: Column | str) -> Column:
    """Trim surrounding spaces and upper-case (carrier codes, status values)."""
    return F.upper(F.trim(_col(c)))


def month_label(c: Column | str) -> Column:
    """'Jan'..'Dec' for months 1 to 12, null for any other value or null."""
    m = _col(c)
    labels = F.array(*[F.lit(x) for x in MONTH_LABELS])
    return F.when(m.between(1, 12), F.element_at(labels, m))


def percent_text(rate: Column | str) -> Column:
    """A rate as percent text: round(rate * 100, 2) then '%' (0.015 -> '1.5%')."""
    pct = round_half_up(_col(rate) * F.lit(100.0), 2)
    return F.concat(pct.cast("string"), F.lit("%"))


def airport_label(code: Column | str, city: Column | str) -> Column:
    """'ABC (City)'; null when code or city is null."""
    return F.concat(_col(code), F.lit(" ("), _col(city), F.lit(")"))


def name_prefix(name: Column | str) -> Column:
    """First two characters of a name, upper-cased: a chart label, not a key."""
    return F.upper(F.substring(_col(name), 1, 2))


def fixed2_text(c: Column | str) -> Column:
    """Round half away from zero to 2 places and always show two decimals."""
    v = round_half_up(_col(c), 2) + F.lit(0.0)
    return F.when(v.isNotNull(), F.format_string("%.2f", v))


def thousands_text(c: Column | str) -> Column:
    """Whole number with comma thousands separators (1234567 -> '1,234,567')."""
    v = _col(c)
    return F.when(v.isNotNull(), F.format_number(v, 0))


def is_present(c: Column | str) -> Column:
    """Not null and, for doubles, not NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def finite_or_null(c: Column | str) -> Column:
    """The value, or null when it is NaN, so aggregates skip it."""
    v = _col(c)
    return F.when(~F.isnan(v), v)
