"""Read and write delimited text: one row per line, positional fields, and no header, quoting or escaping.

This is not CSV. A CSV reader would merge fields after an unmatched quote, convert empty strings to null and skip empty
lines, so lines are read as plain text and split.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, get, lit, nullif, size, split
from pyspark.sql.types import StringType, StructType

from seatwise.functions.evaluation import evaluate_once
from seatwise.functions.text import replace_with_spaces
from seatwise.schemas import ADMISSIONS, NULL_TOKEN
from seatwise.sources import storage

TAB = "\t"
CONTROL_A = "\x01"


def _validate_separator(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator in " \r\n":
        raise ValueError(
            f"A separator is one character other than a letter, digit, space, CR or LF: {separator!r}"
        )
    return separator


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read UTF-8 files or directories into a `line` column, preserving empty lines."""
    return spark.read.text(
        paths if isinstance(paths, str) else list(paths)
    ).withColumnRenamed("value", "line")


def write_lines(lines: DataFrame, path: str, replace: bool = False) -> None:
    """Write a single string column as UTF-8 files in the directory `path`.

    Fails if the directory exists, unless `replace` is set. In that case, the directory is replaced once all new files
    are written, and the previous version is kept alongside it as a backup.
    """
    with (
        storage.replacing(lines.sparkSession, path) if replace else nullcontext(path)
    ) as output_dir:
        lines.write.text(output_dir)


def parse_lines(
    lines: DataFrame,
    schema: StructType = ADMISSIONS,
    separator: str = TAB,
    text_null: str = NULL_TOKEN,
    number_null: str = NULL_TOKEN,
) -> DataFrame:
    """Parse `line` by position, adding the columns of `schema` and the field count `n_fields`.

    Missing fields become null and extra fields are dropped. Fields matching the null token also become null:
    `text_null` applies to string columns and `number_null` to all others.
    """
    fields = split("line", "\\" + _validate_separator(separator), -1)
    text_null_lit = lit(text_null)
    number_null_lit = lit(number_null)
    columns = {"n_fields": size("_fields")}
    for position, field in enumerate(schema):
        raw_value = get("_fields", position)
        if isinstance(field.dataType, StringType):
            columns[field.name] = nullif(raw_value, text_null_lit)
        else:
            columns[field.name] = nullif(raw_value, number_null_lit).cast(
                field.dataType
            )
    return (
        lines.withColumn("_fields", evaluate_once(fields))
        .withColumns(columns)
        .drop("_fields")
    )


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType = ADMISSIONS,
    separator: str = TAB,
    text_null: str = NULL_TOKEN,
    number_null: str = NULL_TOKEN,
) -> DataFrame:
    """Read delimited files or directories into a DataFrame with the given `schema`."""
    return parse_lines(
        read_lines(spark, paths), schema, separator, text_null, number_null
    ).select(*schema.names)


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = TAB,
    null_token: str = NULL_TOKEN,
    replace: bool = False,
) -> None:
    """Write one line per row, replacing separators, CR and LF within values with spaces to preserve the field count.

    See `write_lines` for the behavior of `replace`.
    """
    separator_lit = lit(_validate_separator(separator))
    space_lit = lit(" ")
    null_token_lit = lit(null_token)
    values = [
        df[name] if dtype == "string" else df[name].cast("string")
        for name, dtype in df.dtypes
    ]
    fields = [
        coalesce(F.replace(value, separator_lit, space_lit), null_token_lit)
        for value in values
    ]
    write_lines(
        df.select(replace_with_spaces(concat_ws(separator, *fields), "\r\n")),
        path,
        replace,
    )
