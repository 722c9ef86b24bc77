"""Streaming seat totals per university, using only the latest version of each record.

A narrow state table holds the versions applied so far. Each micro-batch is joined to it inside the JVM: when a newer
version arrives, the old one is retracted and the new one added, and only those deltas are applied to the stored totals.
A batch appends one row per changed record and rewrites existing rows only when it compacts the state table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, stack, struct, when
from pyspark.sql.streaming import StreamingQuery

from seatwise.functions.records import with_seats
from seatwise.scratch import materialize, materialize_and_measure, release
from seatwise.sources.deliveries import record_versions
from seatwise.sources.warehouse import Warehouse
from seatwise.streaming.io import build_stream_writer

CURRENT_SEATS = "live_current_seats"
COUNTED_VERSIONS = "live_counted_versions"

# Running aggregates used to compute `plan_sum`. Seats are summed as decimals so retractions leave no rounding error.
# Rare values that do not fit a decimal are summed separately so they cannot reduce the precision of the others.
_AGGREGATE_COLUMNS = ("n_records", "n_exact", "exact_sum", "n_outsized", "outsized_sum")


def current_seats(
    lines: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    compact_after: int = 100,
) -> StreamingQuery:
    """Maintain record counts and seat totals per university as corrections arrive. See `read_current_seats`.

    The state table is compacted to one row per record whenever `compact_after` batches have added versions.
    """
    version = struct("time", "line_id", "uniname", "seats").alias("version")
    versions_df = with_seats(record_versions(lines)).select("id", version)
    totals_df = _totals(
        _compute_aggregate_deltas(versions_df.select("version.*", lit(1).alias("sign")))
    )
    state_df = versions_df.withColumn("batch", lit(0).cast("long"))
    warehouse.declare(
        COUNTED_VERSIONS,
        state_df.schema,
        f"The versions behind {CURRENT_SEATS}",
        ["batch"],
    )
    warehouse.declare(
        CURRENT_SEATS, totals_df.schema, "Seats per university, as last corrected"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The totals are committed atomically with the batch id, so a replay of a completed batch is skipped.
        if warehouse.run_of(CURRENT_SEATS) != f"batch-{batch_id}":
            _apply_batch(warehouse, batch_df, batch_id, compact_after)

    return (
        build_stream_writer(versions_df, warehouse, CURRENT_SEATS, every)
        .foreachBatch(process_batch)
        .start()
    )


def read_current_seats(warehouse: Warehouse) -> DataFrame:
    """Return (uniname, n_records, plan_sum) as of the latest batch."""
    return warehouse.table(CURRENT_SEATS).select("uniname", "n_records", "plan_sum")


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.groupBy("id").agg(F.max("version").alias("version"))


def _apply_batch(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int, compact_after: int
) -> None:
    partitions = warehouse.partitions(COUNTED_VERSIONS)
    prior_partitions = [
        (stored_batch_id,)
        for (stored_batch_id,) in partitions
        if int(stored_batch_id) < batch_id
    ]
    state_df = (
        warehouse.table(COUNTED_VERSIONS).filter(col("batch") < batch_id).drop("batch")
    )

    # Files are sorted by id, so filtering on the batch's id range skips most of them when there are few corrections.
    incoming_df, id_range = materialize_and_measure(
        _get_latest_versions(batch_df), lowest=F.min("id"), highest=F.max("id")
    )
    existing_df = state_df.filter(
        col("id").between(id_range["lowest"], id_range["highest"])
    ).join(incoming_df, "id", "left_semi")
    joined_df = incoming_df.join(
        _get_latest_versions(existing_df).withColumnRenamed("version", "replaced"),
        "id",
        "left",
    )
    upserts_df = materialize(
        joined_df.filter(isnull("replaced") | (col("version") > col("replaced")))
    )
    should_compact = len(prior_partitions) >= compact_after
    new_versions_df = upserts_df.drop("replaced")
    output_df = (
        _get_latest_versions(state_df.union(new_versions_df)).repartitionByRange("id")
        if should_compact
        else new_versions_df
    )
    output_df = output_df.withColumn("batch", lit(batch_id)).sortWithinPartitions(
        "batch", "id"
    )
    warehouse.put_partitions(
        COUNTED_VERSIONS, output_df, replacing=set(partitions) - set(prior_partitions)
    )

    changes_df = upserts_df.select(
        stack(lit(2), "version", lit(1), "replaced", lit(-1)).alias("version", "sign")
    )
    deltas_df = _compute_aggregate_deltas(changes_df.select("version.*", "sign"))
    totals_df = _totals(
        deltas_df.unionByName(warehouse.table(CURRENT_SEATS).drop("plan_sum"))
    )
    warehouse.replace(CURRENT_SEATS, totals_df, run=f"batch-{batch_id}")
    if should_compact:
        warehouse.drop_partitions(COUNTED_VERSIONS, prior_partitions)
    release(incoming_df, upserts_df)


def _compute_aggregate_deltas(changes_df: DataFrame) -> DataFrame:
    sign = col("sign")
    seat_delta = col("sign") * col("seats")
    decimal_delta = seat_delta.try_cast("decimal(24,12)")
    is_exact = (
        decimal_delta.cast("double").eqNullSafe(seat_delta) & seat_delta.isNotNull()
    )
    is_inexact = ~is_exact & seat_delta.isNotNull()
    return changes_df.filter(col("uniname").isNotNull()).select(
        "uniname",
        sign.alias("n_records"),
        when(is_exact, sign).otherwise(0).alias("n_exact"),
        when(is_exact, decimal_delta)
        .otherwise(0)
        .cast("decimal(38,12)")
        .alias("exact_sum"),
        when(is_inexact, sign).otherwise(0).alias("n_outsized"),
        when(is_inexact, seat_delta).otherwise(0.0).alias("outsized_sum"),
    )


def _totals(deltas_df: DataFrame) -> DataFrame:
    has_seat_values = col("n_exact") + col("n_outsized") > 0
    return (
        deltas_df.groupBy("uniname")
        .agg(*(F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS))
        .filter(col("n_records") > 0)
        .withColumn(
            "outsized_sum",
            when(col("n_outsized") > 0, col("outsized_sum")).otherwise(0.0),
        )
        .withColumn(
            "plan_sum",
            when(
                has_seat_values, col("exact_sum").cast("double") + col("outsized_sum")
            ),
        )
    )
