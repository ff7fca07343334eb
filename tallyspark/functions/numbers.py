"""Parsing, rounding and formatting of numbers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as typed at a till: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Commas, words such as nan or inf,
# and empty text do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _whitespace_class() -> str:
    """A regex class of every character that counts as whitespace when trimming typed text
    (the characters for which ``str.isspace`` holds: ASCII blanks, separators, no-break
    and other Unicode spaces), built from that rule."""
    codes = [c for c in range(0x3001) if chr(c).isspace()]
    return "[" + "".join(f"\\x{{{c:x}}}" for c in codes) + "]"


WHITESPACE = _whitespace_class()


def strip_text(text: Column) -> Column:
    """Text without leading and trailing whitespace (Unicode spaces included)."""
    return F.regexp_replace(text, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def parse_decimal_text(text: Column) -> Column:
    """The number typed in ``text``, or null when it is not a finite decimal number."""
    trimmed = strip_text(text)
    value = F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_integer_text(text: Column) -> Column:
    """The 64-bit whole number typed in ``text``, or null when it is not one."""
    trimmed = strip_text(text)
    return F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("long"))


def exact_sum(col: Column, scale: int = 10) -> Column:
    """Aggregate: the exact decimal sum of a double column (each value as printed)."""
    return F.sum(col.cast(f"decimal({18 + scale},{scale})"))


# Numbers that have an exact value of this type are added exactly, others as doubles.
EXACT = "decimal(37,18)"


def exact(value: Column) -> Column:
    """A number, or its text, as the decimal it is printed as; null if EXACT cannot hold that."""
    fitted = value.try_cast(EXACT)
    return F.when(fitted.cast("double") == value.cast("double"), fitted)


def exact_total(values: Column) -> Column:
    """Aggregate: the sum of numbers as text, so that a stored total loses nothing."""
    fitted = exact(values)
    return F.coalesce(F.when(F.count(fitted) == F.count(values), F.try_sum(fitted)).cast("string"), F.sum(values).cast("string"))


def exact_plus(a: Column, b: Column) -> Column:
    """``a + b`` of two numbers or their texts, as text."""
    return F.coalesce(F.try_add(exact(a), exact(b)).cast("string"), (a.cast("double") + b.cast("double")).cast("string"))


def exact_difference(a: Column, b: Column) -> Column:
    """``a - b`` of two numbers or their texts, as text."""
    return F.coalesce(F.try_subtract(exact(a), exact(b)).cast("string"), (a.cast("double") - b.cast("double")).cast("string"))


def exact_product(a: Column, b: Column) -> Column:
    """``a * b`` of two numbers or their texts: a decimal if their prices and amounts fit, else null."""
    def fitted(value: Column, kind: str) -> Column:
        number = value.try_cast(kind)
        return F.when(number.cast("double") == value.cast("double"), number)

    return F.try_multiply(fitted(a, "decimal(12,4)"), fitted(b, "decimal(25,12)"))


def half_up_mean_2dp(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to two places, as a double.

    ``total`` is an exact decimal sum and ``count`` a row count (aggregate results).
    Rounding uses exact integer division, so a mean lying exactly on a half cent always
    rounds away from zero, whatever the order in which the rows were summed.
    """
    twice_cents = total * 200
    twice_n = count * 2
    up = F.call_function("div", F.abs(twice_cents) + count, twice_n)
    signed = F.when(total < 0, -up).otherwise(up)
    return F.when(count > 0, signed / F.lit(100.0))


def format_2dp(value: Column) -> Column:
    """Two-decimal text of a double, rounding its exact binary value half to even."""
    return F.call_function("format_number", value, F.lit("0.00"))


def shortest_text(value: Column) -> Column:
    """Shortest decimal text of a double that reads back to it (``2.0``, ``1.25``).

    Plain notation from 1e-4 up to 1e16 (``0.0005``, ``10000000.0``), where Spark's own
    cast would switch to ``5.0E-4`` and ``1.0E7``; scientific notation outside that range.
    """
    digits = value.try_cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(digits, "0+$", ""), r"\.$", ".0")
    magnitude = F.abs(value)
    in_range = ((magnitude >= 1e-4) & (magnitude < 1e16)) | (value == 0)
    return F.when(in_range & plain.isNotNull(), plain).otherwise(value.cast("string"))
