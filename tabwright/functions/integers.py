"""Arbitrary-precision integers represented as canonical decimal strings.

Strings keep equality exact where ``bigint`` and ``decimal`` overflow. The limited arithmetic
needed for forecasting is implemented with Spark's built-in string and decimal functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.arrays import longest_run
from tabwright.functions.parsing import is_full_match

# Possessive quantifiers avoid a regex stack overflow on lists with thousands of terms.
_PADDED_INTEGER_PATTERN = r" *+[+-]?+[0-9]++ *+"
INTEGER_LIST_PATTERN = rf"{_PADDED_INTEGER_PATTERN}(?:,{_PADDED_INTEGER_PATTERN})*+"

_EXACT_DOUBLE_DIGITS = 15
_FINITE_DOUBLE_DIGITS = 300
_TAIL_DIGITS = 30
_WIDE_DECIMAL = "decimal(38, 0)"


def is_integer_list(text: Column) -> Column:
    """Check whether ``text`` is one or more comma-separated, optionally space-padded integers."""
    return F.coalesce(is_full_match(text, INTEGER_LIST_PATTERN), F.lit(False))


def parse_integer_list(text: Column) -> Column:
    """Split text that passes ``is_integer_list`` into canonical integer strings."""
    stripped = F.regexp_replace(text, r"[ +]|(?<![0-9])0+(?=[0-9])", "")
    return F.split(F.replace(stripped, F.lit("-0"), F.lit("0")), ",")


def abs_digits(number: Column) -> Column:
    """Return the digits of ``number`` without its sign."""
    return F.ltrim(number, F.lit("-"))


def sign(number: Column) -> Column:
    """Return the sign of ``number`` as -1, 0 or 1."""
    return F.when(number.startswith("-"), -1).when(number == "0", 0).otherwise(1)


def sort_numerically(numbers: Column) -> Column:
    """Sort by numeric value: by signed length, then by digits (nines' complement if negative)."""

    def with_sort_key(number: Column) -> Column:
        is_negative = number.startswith("-")
        return F.struct(
            F.when(is_negative, -F.length(number))
            .otherwise(F.length(number))
            .alias("length"),
            F.when(is_negative, F.translate(number, "0123456789", "9876543210")).alias(
                "mirrored"
            ),
            number.alias("number"),
        )

    return F.sort_array(F.transform(numbers, with_sort_key))["number"]


def mode(numbers: Column) -> Column:
    """Return the most frequent number (smallest on ties) as a struct of ``value`` and ``count``."""
    return longest_run(sort_numerically(numbers))


def log2_magnitude(number: Column) -> Column:
    """Return ``log2(abs(number))``, or null for 0. Supports values beyond the double range."""
    digits = abs_digits(number)
    excess_digits = F.greatest(F.length(digits) - _FINITE_DOUBLE_DIGITS, F.lit(0))
    leading = F.substring(digits, 1, _FINITE_DOUBLE_DIGITS).cast("double")
    return F.log2(leading) + excess_digits * math.log2(10)


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` as a double, rounding only after common leading digits cancel."""
    limb_size = _EXACT_DOUBLE_DIGITS
    num_limbs = F.ceil(F.greatest(F.length(left), F.length(right)) / limb_size).cast(
        "int"
    )

    def get_limb(number: Column, i: Column) -> Column:
        padded = F.lpad(abs_digits(number), num_limbs * limb_size, F.lit("0"))
        return sign(number) * F.substring(padded, i * limb_size + 1, limb_size).cast(
            "long"
        )

    limb_diff = F.aggregate(
        F.sequence(F.lit(0), num_limbs - 1),
        F.lit(0.0),
        lambda acc, i: acc * 10.0**limb_size + (get_limb(left, i) - get_limb(right, i)),
    )
    return F.when(num_limbs == 1, left.cast("double") - right.cast("double")).otherwise(
        limb_diff
    )


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null outside the signed 64-bit range."""
    return F.when(value < 2.0**63, value.try_cast("long"))


def _step_digits(digits: Column, wrap_from: str, wrap_to: str, step: int) -> Column:
    """Add ``step`` (1 or -1) to a positive digit string, propagating the carry or borrow.

    Trailing ``wrap_from`` digits wrap around to ``wrap_to``.
    """
    padded = F.concat(F.lit("0"), digits)
    prefix = F.rtrim(padded, F.lit(wrap_from))
    return F.concat(
        F.left(prefix, F.length(prefix) - 1),
        (F.right(prefix, F.lit(1)).cast("int") + step).cast("string"),
        F.repeat(F.lit(wrap_to), F.length(padded) - F.length(prefix)),
    )


def add_long(number: Column, addend: Column) -> Column:
    """Return the exact sum of an arbitrary-precision integer and a ``bigint``."""
    digits = abs_digits(number)
    base = F.lit(str(10**_TAIL_DIGITS)).cast(_WIDE_DECIMAL)
    head = F.left(digits, F.length(digits) - _TAIL_DIGITS)
    tail = F.right(digits, F.lit(_TAIL_DIGITS)).cast(_WIDE_DECIMAL)
    tail = F.when(number.startswith("-"), tail - addend).otherwise(tail + addend)
    new_head = (
        F.when(tail >= base, _step_digits(head, "9", "0", 1))
        .when(tail < 0, _step_digits(head, "0", "9", -1))
        .otherwise(head)
    )
    magnitude = F.concat(
        new_head, F.lpad(F.pmod(tail, base).cast("string"), _TAIL_DIGITS, "0")
    )
    string_sum = F.concat(
        F.regexp_extract(number, "^-?", 0), F.ltrim(magnitude, F.lit("0"))
    )
    decimal_sum = (number.cast(_WIDE_DECIMAL) + addend).cast("string")
    return F.when(F.length(digits) <= _TAIL_DIGITS, decimal_sum).otherwise(string_sum)
