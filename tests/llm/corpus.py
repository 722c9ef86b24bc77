"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ku ma mi mo na ni no ra ri ta to".split(),
    "bb": "str und sch ein ver ung pf ach ge ber ü".split(),
    "cc": "да не ло ми ра ст ко ве чи жу".split(),
}

# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key id row node root group label size count point box place shingle words width segment first block lot "
    "offset quota tokens found draw values stratum cell digest part"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate `n_words` random words, deterministically for a given seed and language."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    """Build a row for the `documents` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with multiple partitions."""
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names. Each holds its own name as its value."""
    return df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def collect_and_check_passthrough(result_df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that column names are unique and the clashing columns are unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows


def write_corpus(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return their directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        create_df(spark, tables.get(name, []), schema).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


LONG_TEXT = generate_text(-1, 60_000)

# Covers nulls in every column; empty, blank and very long texts; and duplicate rows, IDs and texts.
EDGE_CASE_ROWS = [
    document(-1, None),
    document(-2, ""),
    document(-3, " \t\n\r\x0b\x0c "),
    document(-4, LONG_TEXT),
    document(-5, "x" * 100_000),
    document(-6, "É\u00a0é \U00020000\x00 İ K\u2028k \x1c"),
    document(-7, generate_text(-7, 80), None, None),
    document(None, generate_text(-8, 80)),
    document(None, None, None, None),
    *[document(-9, generate_text(-9, 80))] * 3,
    document(-9, generate_text(-10, 80)),
    document(-11, generate_text(-9, 80)),
]
