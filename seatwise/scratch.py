"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

A result written here outlives any executor, cuts the lineage of iterative jobs, and tells the optimizer its real
size.
"""

import re
import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from seatwise.sources import storage

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_databases: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatwise-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return storage.allocate_dir_path(shared_folder(spark), f"seatwise-{label}")


def scratch_database() -> str:
    """Generate a unique database name and register it for cleanup by `clear_scratch`."""
    name = f"seatwise_{uuid.uuid4().hex}"
    _scratch_databases.append(name)
    return name


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch databases and directories. Call only after all results are stored elsewhere."""
    while _scratch_databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_scratch_databases.pop()} CASCADE")
    storage.delete_owned_dirs(spark, shared_folder(spark))


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, using the `read_as` schema if given or the original otherwise."""
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(read_as or rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Check whether `rows` was returned directly by `materialize`."""
    return rows in _materialized_paths


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if is_materialized(df):
            storage.discard(df.sparkSession, _materialized_paths.pop(df))


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the aggregates in `metrics` in the same pass."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result_df, observation.get
