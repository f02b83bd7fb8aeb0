"""Lenient casts of raw reading texts, kept inside whole-stage codegen (no Python UDF).

Integers: optional sign, digits, optional fraction that is dropped toward zero
('12.7' -> 12, '.5' -> 0, '-12.7' -> -12); anything else or beyond 32 bits is null.
Floats: 32-bit float of decimal or exponent text; NaN, Inf and Infinity in any letter
case with an optional sign; anything else is null. Java suffixes ('1f', '2d') and hex
floats are rejected even though Java's parser would accept them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around texts: space, tab, line feed, carriage return, form feed,
# vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
_DIGITS = r"^[0-9]{1,9}\z"
_INT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_FLOAT_TEXT = (
    r"^[ \t\n\r\f\x0B]*+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan|inf|infinity))[ \t\n\r\f\x0B]*+\z"
)


def strip_final_cr(line: Column) -> Column:
    """Drop one carriage return at the very end of a line (CRLF files)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def trimmed(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(WHITE_SPACE)) == ""  # stops at the first other character


def empty_to_null(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t != "", t)


def lenient_int(text: Column) -> Column:
    """Integer value of a reading text, fraction dropped toward zero; null otherwise.

    Most texts are empty or a few digits, which need no trimming.
    """
    t = trimmed(text)
    whole = F.substring_index(t, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    other = F.when(t.rlike(_INT_TEXT), whole.try_cast("int"))
    return F.when(text != "", F.when(text.rlike(_DIGITS), text.try_cast("int")).otherwise(other))


def strict_float(text: Column) -> Column:
    """32-bit float of a reading text; null when it is not a number.

    One pattern decides, white space around the number included; the cast then reads every such
    text but a signed 'nan'.
    """
    return F.when((text != "") & text.rlike(_FLOAT_TEXT), F.coalesce(text.try_cast("float"), F.lit(float("nan")).cast("float")))
