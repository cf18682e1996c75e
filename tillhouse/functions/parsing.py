"""Column expressions that turn extracted text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens the CSV reader turns into null (the pandas defaults).
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Spellings of the active flag, after trimming and lower-casing.
TRUE_TOKENS: tuple[str, ...] = ("true", "1", "yes", "y")
FALSE_TOKENS: tuple[str, ...] = ("false", "0", "no", "n")

# A plain decimal: optional minus, digits, optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
# A number as phones and ids are written: optional sign, digits, optional fraction.
SIGNED_NUMBER_TEXT = r"^[+-]?([0-9]+)(?:\.([0-9]+))?$"
# yyyy-MM-dd, optionally followed by a space and a time of day.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"
# HH:mm:ss, optionally in the '0 days HH:mm:ss' form of an elapsed time.
TIME_TEXT = r"^(?:0 days )?(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])\z"

_PARSE_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from the edges of values: space, tab, newline,
# vertical tab, form feed and carriage return.
EDGE_WHITESPACE = " \t\n\u000b\f\r"


def strip_edges(c: Column | str) -> Column:
    """Remove all leading and trailing white space, carriage returns included.

    ``trim`` only removes spaces, so a value ending in ``\\r`` would survive
    it; ``btrim`` with the white-space characters does it without a regex.
    """
    return F.btrim(_col(c), F.lit(EDGE_WHITESPACE))


def null_tokens_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def parse_decimal_text(c: Column | str) -> Column:
    """Text to an exact decimal, or null when it is not a plain decimal."""
    s = strip_edges(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(_PARSE_DECIMAL))


def to_money(c: Column | str, dtype: str) -> Column:
    """Round half-even to cents and fit ``dtype``; overflow becomes null."""
    return F.bround(_col(c), 2).try_cast(dtype)


def parse_money(c: Column | str, dtype: str = "decimal(14,2)") -> Column:
    return to_money(parse_decimal_text(c), dtype)


def whole_to_long(n: Column) -> Column:
    """A decimal that is a whole number, as bigint; fractions become null."""
    return F.when(n % 1 == 0, n.try_cast("bigint"))


def parse_count(c: Column | str) -> Column:
    """Whole-number text ('2', '2.0', '-1') to bigint; anything else null."""
    return whole_to_long(parse_decimal_text(c))


def parse_date(c: Column | str) -> Column:
    """ISO date text, optionally with a time, to a date; junk and impossible days null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def parse_bool(c: Column | str) -> Column:
    v = F.lower(strip_edges(c))
    return F.when(v.isin(*TRUE_TOKENS), F.lit(True)).when(v.isin(*FALSE_TOKENS), F.lit(False))


def is_integer_text(c: Column | str) -> Column:
    """True for text that is the usual spelling of a whole number ('7', '-7'), found without a regex."""
    c = _col(c)
    return F.coalesce(c.try_cast("bigint").cast("string") == c, F.lit(False))


def integer_text(c: Column | str, keep_minus: bool) -> Column:
    """Integer text of a whole number written as text, or null.

    Works on the digits themselves, so long ids never pass through floating
    point: '007' and '7.0' give '7', '+7' gives '7'. Most ids are spelled as
    integers already, and only the others are taken apart by regexes.
    """
    c = _col(c)
    s = strip_edges(c)
    whole = F.regexp_extract(s, SIGNED_NUMBER_TEXT, 1)
    frac = F.regexp_extract(s, SIGNED_NUMBER_TEXT, 2)
    digits = F.regexp_replace(whole, r"^0+(?=[0-9])", "")
    ok = s.rlike(SIGNED_NUMBER_TEXT) & ((frac == "") | frac.rlike("^0+$"))
    negative = s.startswith("-") & (digits != "0")
    text = F.when(F.lit(keep_minus) & negative, F.concat(F.lit("-"), digits)).otherwise(digits)
    as_it_is = is_integer_text(c) & (F.lit(keep_minus) | ~c.startswith("-"))
    return F.when(as_it_is, c).when(ok, text)


def is_number_text(c: Column | str) -> Column:
    return is_integer_text(c) | strip_edges(c).rlike(SIGNED_NUMBER_TEXT)


def normalize_phone_text(c: Column | str) -> Column:
    """Phone text to digits-only integer text: sign and leading zeros go."""
    return integer_text(c, keep_minus=False)


def normalize_time_text(c: Column | str) -> Column:
    """``HH:mm:ss`` or ``0 days HH:mm:ss`` to ``HH:mm:ss``; anything else null."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT), F.regexp_extract(c, TIME_TEXT, 1))
