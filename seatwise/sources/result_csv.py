"""Write results as headerless UTF-8 CSV, with `NULL` for missing values and numbers as plain decimals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, replace, when
from pyspark.sql.types import DataType, DoubleType

from seatwise.functions.numbers import plain_decimal
from seatwise.functions.text import replace_with_spaces
from seatwise.sources.delimited import write_lines


def _format_csv_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DoubleType):
        return plain_decimal(value)
    text = replace_with_spaces(value.cast("string"), "\r\n")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[,"]'), quoted).otherwise(text)


def write_result_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write one line per row, preserving row order. Strings are quoted only if they contain a comma or a quote.

    Spark's CSV writer is unsuitable because it writes `86568.0` and `9.9E-5`. `overwrite` is passed to `write_lines`.
    """
    fields = [
        coalesce(_format_csv_field(df[column.name], column.dataType), lit("NULL"))
        for column in df.schema
    ]
    write_lines(df.select(concat_ws(",", *fields)), path, overwrite)
