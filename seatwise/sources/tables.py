"""Read input tables from a data directory with one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from seatwise.functions.records import with_seats
from seatwise.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table with a numeric `seats` column."""
    return with_seats(read_table(spark, data_dir, "admissions"))
