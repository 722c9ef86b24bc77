"""Column expressions and helpers for attaching results to documents, shared by the corpus operators."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    from_json,
    lit,
    struct,
    transform,
    xxhash64,
)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def assign_fold(id_col: str, num_folds: int) -> Column:
    """Assign a deterministic fold in [0, `num_folds`) from the CRC-32 of the id string. Null ids hash as empty."""
    return crc32(text_or_empty(id_col).cast("binary")) % num_folds


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite document key that tolerates null or duplicate ids and is not skewed by a hot id or text."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("text_hash")
    )


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert an arbitrarily nested list or dictionary to a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct is wrapped in `explode` because the optimizer would inline a plain projection into every downstream
    filter and evaluate it several times.
    """
    temp_col = temp_column_name("record")
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def left_join_on_key(docs: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join the non-key columns of `results_df`, which must be unique on `key`. Unmatched rows get nulls."""
    key_col = temp_column_name("key")
    result_col = temp_column_name("found")
    fields = [name for name in results_df.columns if name != "key"]
    packed_df = results_df.select(
        col("key").alias(key_col), struct(*fields).alias(result_col)
    )
    joined_df = docs.withColumn(key_col, key).join(packed_df, key_col, "left")
    return joined_df.withColumns({name: col(result_col)[name] for name in fields}).drop(
        key_col, result_col
    )
