"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A document span that contains all but m of them must
contain one of the m + 1 that are rarest in the corpus (Chaudhuri et al., 2006), so only those are joined. Their offset
in the window determines the candidate span; spans that are too short or out of bounds are discarded, and the rest are
verified word by word.

Only built-in functions are used. Document shingles are never shuffled: the benchmark is split into blocks based on its
measured size, and each block is broadcast in turn.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from seatwise.llm.columns import (
    left_join_on_key,
    let,
    row_key,
    text_or_empty,
    with_struct_fields,
)
from seatwise.llm.sieve import prefiltered_anti_join
from seatwise.scratch import materialize, materialize_and_measure, release

# A word is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed individually because Java
# then uses a lookup table, which is three times as fast as testing ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Documents are searched in overlapping segments to keep rows small regardless of text length.
_SEGMENT_WORDS = 512

# Approximate memory overhead per index row and per word, excluding character data.
_ROW_BYTES, _WORD_BYTES = 128, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Add `n_words`, `hit_spans`, `n_hit`, `item_ids` and `contaminated`. `options` are passed to `search_benchmark`.

    Null and empty texts have no words, and long texts are not truncated. Each row is evaluated on its own text, even
    if its id is null or duplicated. Duplicate items count once; an item with a null id still matches but is omitted
    from `item_ids`. An empty benchmark flags nothing, and empty `docs` gives an empty result. Ties in shingle frequency
    do not affect the result. Input columns named like an output column are overwritten; all others pass through.
    """
    results_df = search_benchmark(
        docs, benchmark, id_col=id_col, text_col=text_col, **options
    )
    # Count words before the join so the text is not shuffled unless the caller selects it.
    with_word_counts = docs.withColumn(
        "n_words",
        regexp_count(text_or_empty(text_col), lit(_WORD_PATTERN)).cast("long"),
    )
    return left_join_on_key(
        with_word_counts, row_key(id_col, text_col), results_df
    ).withColumns(
        {
            "hit_spans": coalesce("hit_spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "n_hit": coalesce("n_hit", lit(0)),
            "contaminated": col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return the rows that `find_contamination` would not flag, unchanged. Nearly all of them avoid a shuffle."""
    contaminated_keys = search_benchmark(
        docs, benchmark, id_col=id_col, text_col=text_col, **options
    ).select("key")
    return prefiltered_anti_join(docs, row_key(id_col, text_col), contaminated_keys)


def search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int | None = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    block_bytes: int = 64 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return materialized (key, hit_spans, item_ids, n_hit) for each row key that matches a window. Arrays are sorted.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter or `window_words` is
    None. It matches a span of equal length that has at least the fraction `containment` of its shingles at the same
    positions; 1.0 requires identical words. ASCII case and punctuation are ignored. `hit_spans` holds the [start, end)
    word offsets of each match, and `n_hit` counts the words covered by any of them.
    """
    if (
        not 0 < containment <= 1
        or shingle_words < 1
        or (window_words is not None and window_words < 1)
    ):
        raise ValueError(
            "containment must be above 0 and at most 1, and windows and shingles need a word"
        )
    windows, metrics = materialize_and_measure(
        _build_benchmark_windows(
            benchmark,
            item_id_col,
            item_text_col,
            window_words,
            shingle_words,
            containment,
        ),
        size=F.sum(_estimate_index_bytes()),
        longest=F.max(size("words")),
        narrowest=F.min("width"),
    )
    key = row_key(id_col, text_col)
    widths = range(metrics["narrowest"] or shingle_words, shingle_words + 1)
    shingles = _extract_document_shingles(
        docs, key, text_or_empty(text_col), widths, metrics["longest"] or 1
    )

    n_blocks = max(1, math.ceil((metrics["size"] or 0) / block_bytes))
    blocks = (
        windows.filter(pmod(xxhash64("words"), n_blocks) == block_id)
        for block_id in range(n_blocks)
    )
    matches = [
        materialize(
            _find_window_matches(
                shingles, _build_prefix_index(block, shingles, shingle_words)
            )
        )
        for block in blocks
    ]
    results_df = (
        reduce(DataFrame.union, matches)
        .groupBy("key")
        .agg(
            sort_array(collect_set("span")).alias("hit_spans"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    hit_positions = flatten(
        transform("hit_spans", lambda span: sequence(span["start"], span["end"] - 1))
    )
    results_df = materialize(
        results_df.withColumn("n_hit", size(array_distinct(hit_positions)).cast("long"))
    )
    release(windows, *matches)
    return results_df


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _hash_shingle(words_col: str, offset_col: str, max_width: int) -> Column:
    """Hash the `width` words starting at `offset_col`."""
    words = (
        when(col("width") > i, get(words_col, col(offset_col) + i))
        for i in range(max_width)
    )
    return xxhash64(*words)


def _build_benchmark_windows(
    benchmark: DataFrame,
    id_col: str,
    text_col: str,
    window_words: int | None,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    """Return (item_id, words, width, n_shingles, needed). A window shorter than a shingle is one narrower shingle."""

    def split_into_windows(words: Column) -> Column:
        length = least(size(words), lit(window_words))
        return transform(
            sequence(lit(1), size(words) - length + 1),
            lambda start: F.slice(words, start, length),
        )

    windows = explode(let(_tokenize(text_or_empty(text_col)), split_into_windows))
    return (
        benchmark.select(col(id_col).alias("item_id"), windows.alias("words"))
        .filter(size("words") > 0)
        .withColumn("width", least(size("words"), lit(shingle_words)))
        .withColumn("n_shingles", size("words") - col("width") + 1)
        .withColumn("needed", ceil(F.round(col("n_shingles") * containment, 9)))
    )


def _prefix_length() -> Column:
    return col("n_shingles") - col("needed") + 1


def _estimate_index_bytes() -> Column:
    return _prefix_length() * (
        _ROW_BYTES + _WORD_BYTES * size("words") + octet_length(array_join("words", ""))
    )


def _extract_document_shingles(
    docs: DataFrame,
    key: Column,
    text: Column,
    widths: Sequence[int],
    max_window_words: int,
) -> DataFrame:
    """Return (key, first, segment, place, shingle): each shingle with its segment, which starts at word `first`."""

    def split_into_segments(words: Column) -> Column:
        def build_segment(start: Column) -> Column:
            segment = F.slice(words, start + 1, _SEGMENT_WORDS + max_window_words - 1)
            return struct(start.alias("first"), segment.alias("segment"))

        return transform(
            sequence(lit(0), size(words), lit(_SEGMENT_WORDS)), build_segment
        )

    return (
        docs.select(key.alias("key"), text.alias("text"))
        .select("key", inline(let(_tokenize(col("text")), split_into_segments)))
        .withColumn("width", explode(lit(list(widths))))
        .filter(size("segment") >= col("width"))
        .withColumn("place", explode(sequence(lit(0), size("segment") - col("width"))))
        .select(
            "key",
            "first",
            "segment",
            "place",
            _hash_shingle("segment", "place", max(widths)).alias("shingle"),
        )
    )


def _build_prefix_index(
    windows: DataFrame, shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Index each distinct window by its shingles with the lowest corpus frequency."""
    window_shingles = materialize(
        windows.groupBy("words", "width", "n_shingles", "needed")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("offset", explode(sequence(lit(0), col("n_shingles") - 1)))
        .withColumn("shingle", _hash_shingle("words", "offset", shingle_words))
    )
    shingle_keys = broadcast(window_shingles.select("shingle").distinct())
    frequencies = (
        shingles.select("shingle")
        .join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    return materialize(
        window_shingles.join(broadcast(materialize(frequencies)), "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter((col("rank") <= _prefix_length()) & col("count").isNotNull())
        .drop("rank", "count")
    )


def _find_window_matches(shingles: DataFrame, index: DataFrame) -> DataFrame:
    """Return (key, span, item_ids) for each document span that matches a benchmark window."""
    start = col("place") - col("offset")
    length = size("words")
    span = struct(
        (col("first") + start).alias("start"),
        (col("first") + start + length).alias("end"),
    )
    candidates = (
        shingles.join(broadcast(index), "shingle")
        .filter((start >= 0) & (start + length <= size("segment")))
        .withColumns({"span": span, "stretch": F.slice("segment", start + 1, length)})
    )

    def shingle_matches(position: Column) -> Column:
        return F.slice("stretch", position, col("width")) == F.slice(
            "words", position, col("width")
        )

    overlap = size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches))
    verified = with_struct_fields(candidates, struct(overlap.alias("shared"))).filter(
        col("shared") >= col("needed")
    )
    return verified.select("key", "span", "item_ids")
