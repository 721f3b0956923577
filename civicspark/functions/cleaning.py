"""Column expressions that clean raw values: codes, numbers, dates, tax ids and state fields.

All of them are built from native Spark expressions, so they run inside whole-stage codegen and
never leave the JVM. Bad values become NULL instead of raising.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point, optional exponent.
# Words such as nan/inf, underscores and hex or type suffixes (1d, 1f, 0x1p3) do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted date layouts, tried in this order by ``clean_date``:
#   year-month-day, day/month/year, year-month-dayThour:minute:second, the same with fractional
#   seconds, and day/month/year hour:minute:second. Years have 4 digits, other parts 1 or 2;
#   hours run to 23, minutes to 59 and seconds to 61.
_TIME = r"([01]?[0-9]|2[0-3]):[0-5]?[0-9]:([0-5]?[0-9]|6[01])"
YMD_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(T" + _TIME + r"(\.[0-9]{1,6})?)?$"
DMY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( " + _TIME + r")?$"

_INT64_LIMIT = 9.223372036854775807e18


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def ascii_digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def clean_geo_code(raw: Column, state_codes: Iterable[str] | None) -> Column:
    """A seven-digit municipality code, or NULL.

    The raw text is stripped and cut before its first '.', so ``'5100007.0'`` becomes ``'5100007'``.
    With ``state_codes`` given, the first two digits must also be a known state code.
    """
    s = F.substring_index(strip(raw.cast("string")), ".", 1)
    ok = s.rlike(r"^[0-9]{7}$")
    if state_codes is not None:
        ok = ok & F.substring(s, 1, 2).isin(list(state_codes))
    return F.when(ok, s)


def _finite(d: Column) -> Column:
    return (d != float("inf")) & (d != float("-inf"))


def clean_integer(raw: Column) -> Column:
    """Parse text as an integer: commas and spaces are deleted, then a decimal number is truncated
    toward zero. So ``'1,234'`` is 1234, ``'12,5'`` is 125 and ``'1.234,56'`` is 1."""
    s = strip(F.translate(raw.cast("string"), ", ", ""))
    # Whole digits are kept as they are; only numbers with an exponent go through floating point.
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    d = s.try_cast("double")
    scaled = F.when(_finite(d) & (F.abs(d) < _INT64_LIMIT), d.try_cast("bigint"))
    return F.when(s.rlike(NUMBER_PATTERN), F.when(s.rlike("[eE]"), scaled).otherwise(whole))


def clean_decimal(raw: Column) -> Column:
    """Parse text as a decimal with ',' as the decimal mark: ``'123,45'`` is 123.45 and
    ``'1.234,56'`` is NULL (two decimal points)."""
    s = strip(F.translate(raw.cast("string"), ", ", "."))
    d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(_finite(d), d)


def clean_date(raw: Column) -> Column:
    """Parse stripped text as a date in one of the accepted layouts; anything else is NULL.

    Only the date part is kept. Month and day must form a real date (``31/02/2022`` is NULL);
    far dates such as 9999-12-31 are kept.
    """
    s = strip(raw.cast("string"))
    ymd = (
        F.when(s.rlike(YMD_PATTERN), F.regexp_replace(s, YMD_PATTERN, "$1-$2-$3"))
        .when(s.rlike(DMY_PATTERN), F.regexp_replace(s, DMY_PATTERN, "$3-$2-$1"))
    )
    return F.when(~ymd.startswith("0000"), F.try_to_date(ymd, "yyyy-M-d"))


def leading_month(text: Column) -> Column:
    """The leading number of text that starts with one or two digits, '/', and four digits (no range check)."""
    pattern = r"^([0-9]{1,2})/[0-9]{4}"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).cast("bigint"))


def entity_type(tax_id: Column) -> Column:
    """'PF' for 11 digits (a person), 'PJ' for 14 digits (a company), else 'UNKNOWN'; no checksum."""
    n = F.length(ascii_digits(tax_id))
    return F.when(n == 11, "PF").when(n == 14, "PJ").otherwise("UNKNOWN")


def mask_tax_id(tax_id: Column) -> Column:
    """Hide all but the last digits of a tax id.

    11 digits: ``***.***789-01``; 14 digits: ``**.***.***/0001-99``; more than 4 digits otherwise:
    one star per hidden digit and the last 4; 4 or fewer digits stay as they are. Empty gives NULL.
    """
    d = ascii_digits(tax_id)
    n = F.length(d)
    masked = (
        F.when(n == 11, F.concat(F.lit("***.***"), F.substring(d, 7, 3), F.lit("-"), F.substring(d, 10, 2)))
        .when(n == 14, F.concat(F.lit("**.***.***/"), F.substring(d, 9, 4), F.lit("-"), F.substring(d, 13, 2)))
        .when(n > 4, F.concat(F.repeat(F.lit("*"), n - 4), F.substring(d, -4, 4)))
        .otherwise(d)
    )
    return F.when(tax_id.isNotNull() & (tax_id != ""), masked)


def state_code_from_text(text: Column, uf_to_code: Mapping[str, str]) -> Column:
    """Map a state abbreviation (any case, padded) or a state code to the state code, else NULL."""
    s = F.upper(strip(text))
    lookup = F.create_map(*[F.lit(x) for kv in sorted(uf_to_code.items()) for x in kv])
    codes = sorted(set(uf_to_code.values()))
    return F.coalesce(F.try_element_at(lookup, s), F.when(s.isin(codes), s))


def surrogate_id(prefix: Column, masked_tax_id: Column, has_tax_id: Column, pos: Column) -> Column:
    """``PREFIX_<7-digit hash>_<pos, 5+ digits>`` with a tax id, else ``PREFIX_<pos, 8+ digits>``.

    The hash is the MD5 of the masked id, its first 15 hex digits read as a number, modulo 10^7,
    so it is stable across runs and engines and never exposes the hidden digits.
    """
    h = F.conv(F.substring(F.md5(F.coalesce(masked_tax_id, F.lit(""))), 1, 15), 16, 10).cast("bigint") % 10_000_000
    return F.when(
        has_tax_id,
        F.concat(prefix, F.lit("_"), F.format_string("%07d", h), F.lit("_"), F.format_string("%05d", pos)),
    ).otherwise(F.concat(prefix, F.lit("_"), F.format_string("%08d", pos)))
