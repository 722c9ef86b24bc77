"""Parse numbers from dirty text and format them as plain decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring_index,
    transform,
    when,
)

# Spark's casts also accept `NaN`, `5d`, `0x1p3` and control characters, so validate with a regex first.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_DIGITS_PATTERN = r"\A[0-9]++\z"


def lenient_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, or return null. Surrounding whitespace is allowed."""
    # Fast path: nearly all values are short integers, and skipping the regex for them halves the scan time.
    is_short_integer = octet_length(text).between(1, 9) & (
        ltrim(text, lit("0123456789")) == ""
    )
    number = text.try_cast("double")
    is_finite_decimal = text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf"))
    return when(is_short_integer, text.try_cast("int")).when(is_finite_decimal, number)


def is_year(text: Column) -> Column:
    """Return whether the text is exactly four ASCII digits."""
    return text.rlike(_YEAR_PATTERN)


def year_number(text: Column) -> Column:
    """Parse the text as an integer if it is exactly four ASCII digits, otherwise return null."""
    return when(is_year(text), text.try_cast("int"))


def is_digits(text: Column) -> Column:
    """Return whether the text is one or more ASCII digits."""
    return text.rlike(_DIGITS_PATTERN)


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, with no exponent and no trailing `.0`."""
    # `transform` binds the scientific notation to a lambda variable, so it is evaluated once, not per reference.
    magnitude = transform(
        array(_format_shortest_scientific(F.abs(number))), _scientific_to_decimal
    )[0]
    return (
        when(number == 0, "0")
        .when(
            F.abs(number) < float("inf"),
            concat(when(number < 0, "-").otherwise(""), magnitude),
        )
        .otherwise(number.cast("string"))
    )


def _format_shortest_scientific(number: Column) -> Column:
    """Format a double in scientific notation with 15, 16 or 17 significant digits, whichever round-trips first.

    Values that need fewer than 15 digits are padded with trailing zeros.
    """
    candidates = [
        format_string(f"%.{precision - 1}e", number) for precision in (15, 16, 17)
    ]
    return coalesce(
        *(when(text.try_cast("double") == number, text) for text in candidates[:-1]),
        candidates[-1],
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    integer_length = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            integer_length <= 0,
            concat(lit("0."), repeat(lit("0"), -integer_length), digits),
        )
        .when(integer_length >= length(digits), rpad(digits, integer_length, "0"))
        .otherwise(
            concat(
                left(digits, integer_length),
                lit("."),
                substr(digits, integer_length + 1),
            )
        )
    )
