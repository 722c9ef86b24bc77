"""Word, symbol and repetition counts for a text, as column expressions that require no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from seatwise.llm.columns import let, text_or_empty, with_struct_fields

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def split_words(text: Column) -> Column:
    """Split a text into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / greatest(denominator, lit(1))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the `compute_statistics` counts for each full text. All counts are 0 for a null or empty text."""
    text = text_or_empty(text_col)
    return with_struct_fields(
        docs, let(split_words(text), lambda words: compute_statistics(text, words))
    )


def compute_statistics(text: Column, words: Column) -> Column:
    """Return a struct of text statistics. `words` is the text's word array, bound by `let`.

    - `n_words` and `word_chars`: number of words and their total length in code points
    - `n_symbols`: number of characters that are common in markup and rare in prose
    - `n_lines` and `n_dup_lines`: number of non-blank lines, and how many of them duplicate an earlier line
    - `n_repeat_words`: number of words covered by any three-word window that occurs more than once
    """

    def build_struct(lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)), build_struct
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate windows, found in O(n log n) by sorting the windows' 64-bit hashes."""

    def hash_window(start: Column) -> Column:
        return xxhash64(
            *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )

    def count_covered_words(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(windows), _count_words_in_duplicate_windows)
        )

    hashes = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_window)
    return when(
        size(words) > REPEAT_WINDOW, let(hashes, count_covered_words)
    ).otherwise(0)


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["hash"] == prev_window["hash"]) | (
            window["hash"] == next_window["hash"]
        )

    def get_word_positions(window: Column) -> Column:
        return array(*(window["start"] + offset for offset in range(REPEAT_WINDOW)))

    return size(
        array_distinct(
            flatten(transform(F.filter(windows, is_duplicate), get_word_positions))
        )
    )
