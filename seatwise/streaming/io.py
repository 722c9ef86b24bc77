"""Streaming sources and sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from seatwise.schemas import ADMISSION_LINES
from seatwise.session import clone_session
from seatwise.sources.warehouse import Warehouse


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = ADMISSION_LINES,
    max_files_per_trigger: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories.

    Every state store partition writes files in each micro-batch, so low-cardinality aggregations run faster with
    fewer `partitions`. When set, the value is applied to a cloned session so that other jobs are unaffected.
    """
    if partitions:
        spark = clone_session(spark, {"spark.sql.shuffle.partitions": str(partitions)})
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
    )
    return reader.parquet(input_dir)


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries if isinstance(queries, list) else [queries]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def build_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that uses the checkpoint location of table `name`.

    Uses a processing-time trigger if `trigger_interval` is set, and an available-now trigger otherwise.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.stream_checkpoint(name)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def append_to_table(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    comment: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics. Readers only see files committed by Spark's file sink."""
    warehouse.declare(name, stream_df.schema, comment)
    return (
        build_stream_writer(stream_df, warehouse, name, trigger_interval)
        .format("parquet")
        .toTable(warehouse.full_name(name))
    )


def mirror_to_table(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    comment: str,
    trigger_interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_schema: str | None = None,
) -> StreamingQuery:
    """Overwrite a table with a low-cardinality streaming aggregation after each micro-batch.

    The table is fully rewritten from the aggregation state, so replaying a batch is idempotent. `transform` is applied
    before each write. If it changes the schema, pass the new schema as a DDL string in `output_schema`.
    """
    warehouse.declare(
        name,
        StructType.fromDDL(output_schema) if output_schema else aggregated_df.schema,
        comment,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache the batch: every evaluation updates the state again, and `transform` may read it more than once.
        batch_df.persist()
        try:
            warehouse.replace(name, transform(batch_df), run=f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    return (
        build_stream_writer(aggregated_df, warehouse, name, trigger_interval)
        .outputMode("complete")
        .foreachBatch(write_batch)
        .start()
    )
