"""Column expressions for cleaning and parsing names and other free-text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

from seatwise.schemas import PLACEHOLDER


def is_known(text: Column) -> Column:
    """Return whether the text is non-null, non-empty and not the placeholder. The result is never null."""
    return text.isNotNull() & ~text.isin("", PLACEHOLDER)


def cleaned(text: Column) -> Column:
    """Trim surrounding spaces (U+0020) and convert empty or placeholder values to null."""
    trimmed = trim(text)
    return when(is_known(trimmed), trimmed)


def replace_with_spaces(text: Column, characters: str) -> Column:
    """Replace each of `characters` in the text with a space."""
    for character in characters:
        text = replace(text, lit(character), lit(" "))
    return text


def qualifiers(name: Column) -> Column:
    """Extract the distinct, non-empty strings in a name's innermost parentheses, ASCII or full-width."""
    matches = regexp_extract_all(name, lit("[(（]([^()（）]*+)[)）]"), 1)
    return array_remove(array_distinct(transform(matches, lambda text: trim(text))), "")


def stem(name: Column) -> Column:
    """Remove whitespace and qualifiers (everything from the first opening parenthesis) from a major's name."""
    return regexp_replace(name, r"(?s)[(（].*|[\s\u3000]", "")
