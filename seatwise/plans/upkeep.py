"""Maintenance of tables derived from deliveries: running totals per university and seat count history per record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seatwise.functions.records import with_seats
from seatwise.operators.ordering import build_validity_periods
from seatwise.sources.deliveries import record_versions
from seatwise.sources.warehouse import Warehouse

UNIVERSITY_TOTALS = "university_totals"
PLAN_HISTORY = "plan_history"


def merge_university_totals(
    warehouse: Warehouse, facts: DataFrame, delivery: str
) -> DataFrame:
    """Incrementally merge one delivery into the stored (uniname, n_rows, plan_sum), without reading earlier facts.

    Idempotent wherever a previous run was interrupted: the totals are committed atomically with the delivery name,
    and that name is durably recorded before the next delivery replaces it, so a replayed delivery is skipped.
    """
    last_delivery = warehouse.run_of(UNIVERSITY_TOTALS)
    if delivery == last_delivery or warehouse.is_done(
        UNIVERSITY_TOTALS, f"merge.{delivery}"
    ):
        return warehouse.table(UNIVERSITY_TOTALS)
    partial_totals = (
        with_seats(facts)
        .filter(col("uniname").isNotNull())
        .select("uniname", lit(1).alias("n_rows"), col("seats").alias("plan_sum"))
    )
    if last_delivery:
        warehouse.mark_done(UNIVERSITY_TOTALS, f"merge.{last_delivery}")
        partial_totals = partial_totals.unionByName(warehouse.table(UNIVERSITY_TOTALS))
    totals = partial_totals.groupBy("uniname").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("plan_sum").alias("plan_sum")
    )
    return warehouse.replace(
        UNIVERSITY_TOTALS, totals, "Records and seats per university", run=delivery
    )


def store_plan_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store and return the SCD Type 2 history of seat counts as (id, version_no, plan, valid_from, valid_to).

    Lines are ordered by issue time, so late-arriving data is placed at the correct point in the history.
    """
    history = build_validity_periods(
        record_versions(lines), key="id", value="plan", time="time", tie_break="line_id"
    )
    return warehouse.replace(
        PLAN_HISTORY, history, "The seat figures of each record over time"
    )
