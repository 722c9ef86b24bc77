"""Helpers for building small inputs and comparing results."""

import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatwise.functions.records import with_seats
from seatwise.schemas import (
    ADMISSION_COLUMNS,
    ADMISSION_LINES,
    ADMISSIONS,
    NULL_TOKEN,
    TABLES,
)


def get_sample_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fact(**fields: str | None) -> tuple:
    """Build a fact table row, with unspecified columns set to null."""
    assert set(fields) <= set(ADMISSION_COLUMNS)
    return tuple(fields.get(name) for name in ADMISSION_COLUMNS)


def facts(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a fact table DataFrame with only the space-separated `columns` populated."""
    return create_df(
        spark,
        (fact(**dict(zip(columns.split(), row, strict=True))) for row in rows),
        ADMISSIONS,
    )


def create_plans_df(
    spark: SparkSession, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create the same DataFrame as `facts`, plus a numeric `seats` column."""
    return with_seats(facts(spark, columns, rows))


def line(**fields: str | None) -> str:
    """Build a raw tab-separated input line with all 18 fields."""
    return "\t".join(NULL_TOKEN if value is None else value for value in fact(**fields))


def lines(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of raw lines from (file_name, issued_at, arrived_at, line) tuples, numbered from 1."""
    return create_df(
        spark,
        ((line_number, *row) for line_number, row in enumerate(rows, 1)),
        ADMISSION_LINES,
    )


def timestamp_for_day(day_offset: float) -> datetime:
    """Return the timestamp `day_offset` days after 2026-03-01 00:00 UTC."""
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


def read_data_bytes(directory: str | Path) -> bytes:
    """Read and concatenate a directory's part files in filename order."""
    return b"".join(
        path.read_bytes() for path in sorted(Path(directory).glob("part-*"))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(collect_tuples(df.select(spark_partition_id()))).values()
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def stage_totals(spark: SparkSession) -> Iterator[Counter]:
    """Sum the block's stage metrics on exit: rows `read` and `shuffled`, `shuffled_bytes`, peak execution `memory`."""
    jvm_context = spark.sparkContext._jsc.sc()
    totals = Counter()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield totals
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }:
        metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
        totals.update(
            shuffled=metrics.shuffleWriteRecords(), memory=metrics.peakExecutionMemory()
        )
        totals.update(
            shuffled_bytes=metrics.shuffleWriteBytes(), read=metrics.inputRecords()
        )


class SimulatedCrash(Exception):
    """Raised to simulate a job failure in fault injection tests."""


@contextmanager
def stopping(
    target_class: type,
    method_name: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator:
    """Inject a crash before (or `after`) the first method call matching `when`, and assert that the block raises."""
    original_method = getattr(target_class, method_name)

    def inject_crash(self, *args, **kwargs):
        if not when(*args):
            return original_method(self, *args, **kwargs)
        if after:
            original_method(self, *args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(target_class, method_name, inject_crash), pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="^$|Stop"
    ):
        yield


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def collect_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in row
    )


def assert_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a small tolerance."""
    actual, expected = (
        sorted(map(_normalize_row, collect_tuples(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert [data_type.id for data_type in actual.schema.types] == [
        data_type.id for data_type in expected.schema.types
    ]
    assert_rows(actual, expected)
