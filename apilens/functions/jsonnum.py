"""Lenient reading of JSON numbers that producers send in several shapes.

Numeric fields are parsed as VARIANT by ``from_json`` so that the JSON type of
each value stays visible: a bare integer, a quoted string of digits, a
decimal, ``null`` or a missing field can each be treated as the rules say,
which a ``LongType`` field (quoted numbers become corrupt) or a ``StringType``
field (``-5`` and ``"-5"`` look the same) cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"


def kind(v: Column) -> Column:
    """JSON type of a variant: BIGINT, STRING, DECIMAL(p,s), DOUBLE, VOID (JSON null), ...

    Null when the field is missing.
    """
    return F.schema_of_variant(v)


def _is_fraction(k: Column) -> Column:
    return k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT")


def integer_or_digits(v: Column, type_name: str = "bigint") -> Column:
    """Value of a JSON integer or of a string of ASCII digits; null for anything else."""
    return integer_or_digits_text(kind(v), F.try_variant_get(v, "$", "string"), type_name)


def lenient_integer(v: Column) -> Column:
    """Integer value of a number or digit string; decimals truncated toward zero.

    Missing and JSON null give 0.  Anything else (text, boolean, object,
    array, a number too large for 64 bits) gives null, which callers treat as
    a reject.
    """
    return lenient_integer_text(kind(v), F.try_variant_get(v, "$", "string"))


def kind_and_text(v: Column, name: str) -> list[Column]:
    """``<name>_kind`` and ``<name>_text`` columns: the JSON type and the value as text.

    Computing these once in their own projection lets the rules below work on
    plain strings, so each variant is inspected once per row.
    """
    return [kind(v).alias(f"{name}_kind"), F.try_variant_get(v, "$", "string").alias(f"{name}_text")]


def integer_or_digits_text(k: Column, text: Column, type_name: str = "bigint") -> Column:
    """``integer_or_digits`` on a precomputed kind and text."""
    return (F.when(k == "BIGINT", text.try_cast(type_name))
             .when((k == "STRING") & text.rlike(DIGITS), text.try_cast(type_name)))


def lenient_integer_text(k: Column, text: Column) -> Column:
    """``lenient_integer`` on a precomputed kind and text (decimals truncated toward zero).

    A plain decimal keeps its integer digits (no rounding on the way); a
    number in exponent form goes through DOUBLE, whose cast to BIGINT
    truncates toward zero.
    """
    integer_digits = F.regexp_extract(text, r"\A(-?[0-9]+)\.[0-9]*\z", 1)
    fraction = (F.when(k.startswith("DECIMAL") & (integer_digits != ""), integer_digits.try_cast("bigint"))
                 .otherwise(text.try_cast("double").try_cast("bigint")))
    return (F.when(k.isNull() | (k == "VOID"), F.lit(0).cast("bigint"))
             .when(_is_fraction(k), fraction)
             .otherwise(integer_or_digits_text(k, text)))


def whole_sum(column: str) -> Column:
    """Sum of BIGINT values that never overflows: a total beyond 64 bits becomes the largest (or smallest) BIGINT.

    The upper and lower halves are summed apart, which stays within 64 bits
    for up to two billion rows of any size in a group.
    """
    low_half = F.lit((1 << 32) - 1)
    high = F.sum(F.shiftright(column, 32))
    low = F.sum(F.col(column).bitwiseAND(low_half))
    carried = high + F.shiftright(low, 32)
    return (F.when(carried > (1 << 31) - 1, F.lit((1 << 63) - 1))
             .when(carried < -(1 << 31), F.lit(-(1 << 63)))
             .otherwise(F.shiftleft(carried, 32) + low.bitwiseAND(low_half)))
