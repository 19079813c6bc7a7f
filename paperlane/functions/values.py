"""Typed readings of model-written text values, as Spark column expressions.

Everything here is a pure column expression: it runs inside whole-stage
codegen, never raises on malformed input (ANSI mode stays on) and maps bad
values to NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def _ymd_date(y: Column, m: Column, d: Column) -> Column:
    """Date from integer-like text parts, NULL unless they name a real day."""
    text = F.concat_ws(
        "-", F.lpad(y, 4, "0"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0")
    )
    return F.try_to_date(text, "yyyy-MM-dd")


# yyyy-m-d, optionally followed by a space or T and anything.
_ISO_DATE = r"(?s)^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T].*)?$"


def read_iso_date(c: Column | str) -> Column:
    """Date from trimmed text of the form yyyy-m-d[ or T ...]; else NULL.

    '2026-03-18 (approx)' reads as 2026-03-18; '2026/03/18', 'March 18, 2026'
    and '2026-02-30' give NULL.
    """
    s = strip_ws(c)
    parsed = _ymd_date(
        F.regexp_extract(s, _ISO_DATE, 1),
        F.regexp_extract(s, _ISO_DATE, 2),
        F.regexp_extract(s, _ISO_DATE, 3),
    )
    return F.when(s.rlike(_ISO_DATE), parsed)


_INT_PART = r"^\s*\+?\d+\s*$"


def read_dashed_date(c: Column | str) -> Column:
    """Date from the first 10 characters read as year-month-day integers.

    Exactly three dash-separated parts, each an unsigned integer (surrounding
    white space allowed), naming a real day from year 1 on; else NULL.
    """
    parts = F.split(F.substring(col_of(c), 1, 10), "-", -1)
    y, m, d = (F.regexp_replace(F.get(parts, i), r"[\s+]", "") for i in range(3))
    ok = (
        (F.size(parts) == 3)
        & F.get(parts, 0).rlike(_INT_PART)
        & F.get(parts, 1).rlike(_INT_PART)
        & F.get(parts, 2).rlike(_INT_PART)
        & (F.length(F.regexp_replace(y, "^0+", "")) <= 4)
        & (F.length(F.regexp_replace(m, "^0+", "")) <= 2)
        & (F.length(F.regexp_replace(d, "^0+", "")) <= 2)
    )
    y4 = F.regexp_replace(y, "^0+(?=\\d)", "")
    m2 = F.regexp_replace(m, "^0+(?=\\d)", "")
    d2 = F.regexp_replace(d, "^0+(?=\\d)", "")
    return F.when(ok & (y4 != "0"), _ymd_date(y4, m2, d2))


def first_int(c: Column | str, max_value: int) -> Column:
    """The first run of digits as an INT; NULL if none or above max_value."""
    digits = F.regexp_extract(col_of(c), r"(\d+)", 1)
    trimmed = F.regexp_replace(digits, "^0+(?=\\d)", "")
    small = F.length(trimmed) <= 9
    value = F.when((digits != "") & small, trimmed.try_cast("int"))
    return F.when(value <= max_value, value)


def clean_money(c: Column | str) -> Column:
    """Money text to DECIMAL(18,2).

    Keeps only digits and dots; when that is digits with at most one dot it is
    rounded half up to cents, else NULL.  So '$1,420.75' is 1420.75,
    '-$50.00' is 50.00, '1.420,75' is 1.42 and 'USD 5.00.' is NULL.  The
    rounding works on the decimal text, so no binary float is involved.
    """
    s = F.regexp_replace(col_of(c), r"[^0-9.]", "")
    valid = s.rlike(r"^[0-9]*\.?[0-9]*$") & s.rlike(r"[0-9]")
    int_part = F.regexp_extract(s, r"^([0-9]*)", 1)
    frac = F.regexp_extract(s, r"\.([0-9]*)$", 1)
    cents_text = F.concat(
        F.when(int_part == "", F.lit("0")).otherwise(int_part),
        F.rpad(F.substring(frac, 1, 2), 2, "0"),
    )
    round_up = F.when(F.substring(frac, 3, 1) >= F.lit("5"), 1).otherwise(0)
    cents = cents_text.try_cast("decimal(38,0)") + round_up
    return F.when(valid, (cents / F.lit(100)).try_cast("decimal(18,2)"))


def money_text(c: Column | str) -> Column:
    """DECIMAL money as '$3,310.00'."""
    return F.concat(F.lit("$"), F.format_number(col_of(c).cast("double"), 2))


def slug(c: Column | str, max_len: int = 80) -> Column:
    """Lowercase; runs outside a-z0-9 become '-'; trim dashes; then cut."""
    s = F.regexp_replace(F.lower(col_of(c)), r"[^a-z0-9]+", "-")
    s = F.regexp_replace(s, r"^-+|-+$", "")
    return F.substring(s, 1, max_len)


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Constant-map lookup (NULL when absent); Catalyst folds the literal map."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def in_list(c: Column, values) -> Column:
    """NULL-safe membership: false (not NULL) for a NULL value."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp shifted so the session renders its UTC wall-clock time."""
    return F.to_utc_timestamp(col_of(ts), F.current_timezone())


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp as UTC text, whatever the session time zone."""
    return F.date_format(utc_wall_clock(ts), fmt)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(utc_wall_clock(ts))
