"""Compaction of the small files that deliveries leave in the fact table. Row contents are unchanged."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    floor,
    input_file_name,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from seatwise.functions.numbers import is_year
from seatwise.operators.joins import lookup_join
from seatwise.operators.ordering import running_totals
from seatwise.scratch import materialize
from seatwise.sources.facts import MIXED_PARTITION, FactTable, year_partition

ROWS_PER_FILE = 1_000_000

# Up to _MOST_SCANS years get a dedicated scan, provided each fills at least _LEAST_FILL of a file.
# The remaining years share one scan and one shuffle.
_MOST_SCANS, _LEAST_FILL = 32, 0.1

# Each dedicated scan reads the entire mixed partition. Splitting it by year first adds a write and a read, which pays
# off once more than this many large years have rows in it.
_MAX_RESCANS = 2
_ROWS_PER_SPLIT_TASK = 100_000


def compact(facts: FactTable, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Compact the year partitions that need it and return their names. Up-to-date reports are not invalidated.

    Afterwards no file exceeds `rows_per_file` rows or contains rows superseded by a merge, and each raw `year` value
    spans at most twice the minimum number of files. Idempotent: a second run rewrites nothing.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    has_merges = facts.recover().superseded_bytes > 0
    counts = materialize(_count_rows_per_file(facts))
    year_stats = _find_years_to_compact(counts, rows_per_file)
    years = sorted(row.plan_year for row in year_stats)
    if years or has_merges:
        large_years = _select_large_years(year_stats, rows_per_file)
        mixed_counts = {row.plan_year: row.n_mixed for row in year_stats}
        mixed_years = [year for year in large_years if mixed_counts[year]]
        if len(mixed_years) > _MAX_RESCANS:
            facts.split_mixed(
                mixed_years,
                n_tasks=math.ceil(sum(mixed_counts.values()) / _ROWS_PER_SPLIT_TASK),
            )
        needs_rewrite = col("plan_year").isin(years)
        df = facts.read("source_file", "loaded_in", "plan_year").filter(needs_rewrite)
        facts.rewrite(
            years,
            _coalesce_large_years(
                df, counts.filter(needs_rewrite), large_years, rows_per_file
            ),
            rows_per_file,
        )
    return years


def _count_rows_per_file(facts: FactTable) -> DataFrame:
    """Count stored rows as (plan_year, year, file, count). Negative counts with a null file offset superseded rows.

    Reads only the year columns and, after a merge, the ids. The whole compaction is planned from these counts.
    """
    stored = (
        facts.read_stored()
        .withColumn("file", input_file_name())
        .groupBy("plan_year", "year", "file")
        .count()
    )
    superseded = (
        facts.read_superseded()
        .groupBy("plan_year", "year")
        .agg((-count("*")).alias("count"))
    )
    return stored.unionByName(superseded, allowMissingColumns=True)


def _find_years_to_compact(counts: DataFrame, rows_per_file: int) -> list[Row]:
    """Return each `plan_year` to rewrite with its final `n_rows`, of which `n_mixed` are now in the mixed partition.

    Collects at most 10,002 rows to the driver.
    """
    n_rows = F.sum("count")
    is_mixed = col("plan_year") == MIXED_PARTITION
    file_stats = counts.groupBy("plan_year", "file").agg(
        ((n_rows > rows_per_file) | is_mixed).alias("untidy")
    )
    is_fragmented = count("file") > ceil(2 * n_rows / rows_per_file)
    has_superseded = F.min("count") < 0
    raw_year_stats = counts.groupBy("year").agg(
        (is_fragmented | has_superseded | bool_or(is_mixed)).alias("untidy"),
        n_rows.alias("n_rows"),
        F.sum(when(is_mixed, col("count"))).alias("n_mixed"),
    )
    return (
        raw_year_stats.withColumn("plan_year", year_partition())
        .unionByName(file_stats, allowMissingColumns=True)
        .groupBy("plan_year")
        .agg(
            bool_or("untidy").alias("untidy"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_mixed").alias("n_mixed"),
        )
        .filter("untidy")
        .fillna(0)
        .collect()
    )


def _select_large_years(year_stats: list[Row], rows_per_file: int) -> dict[str, int]:
    """Return the row count of each year that gets a dedicated scan, largest first."""
    eligible = [
        row
        for row in year_stats
        if row.plan_year.isdigit() and row.n_rows >= _LEAST_FILL * rows_per_file
    ]
    eligible.sort(key=lambda row: (-row.n_rows, row.plan_year))
    return {row.plan_year: row.n_rows for row in eligible[:_MOST_SCANS]}


def _coalesce_large_years(
    df: DataFrame, counts: DataFrame, large_years: dict[str, int], rows_per_file: int
) -> DataFrame:
    """Coalesce each large year to one partition per target file, without a shuffle, and repartition the rest.

    Each task writes at most one partial file, so a large year ends up with fewer than twice its target file count.
    """
    year_col = col("year")
    partition_col = col("plan_year")
    year_dfs = [
        df.filter(
            partition_col.isin(year, MIXED_PARTITION) & (year_col == year)
        ).coalesce(math.ceil(n_rows / rows_per_file))
        for year, n_rows in large_years.items()
    ]
    is_remaining = ~partition_col.isin(list(large_years)) & (
        year_col.isNull() | ~year_col.isin(list(large_years))
    )
    remaining_df = _repartition_for_output(
        df.filter(is_remaining), counts.filter(is_remaining), rows_per_file
    )
    return reduce(DataFrame.union, [*year_dfs, remaining_df.select(*df.columns)])


def _repartition_for_output(
    df: DataFrame, counts: DataFrame, rows_per_file: int
) -> DataFrame:
    """Salt frequent `year` values across dedicated partitions and pack rare ones into shared partitions.

    Partitions are assigned from a running total, one per half file, so a shared partition never fills a file.
    Frequent values come first and reserve whole partitions.
    """
    bin_size = max(1, rows_per_file // 2)
    n_rows = col("count")
    df = df.withColumn("year_text", struct("year"))
    layout = (
        counts.groupBy(struct("year").alias("year_text"))
        .agg(F.sum(n_rows).alias("count"))
        .filter(n_rows > 0)
    )
    layout = layout.withColumns(
        {"is_rare": n_rows <= bin_size, "tasks": ceil(n_rows / rows_per_file)}
    )
    allocation = when(col("is_rare"), n_rows).otherwise(col("tasks") * bin_size)
    layout, totals = running_totals(layout, ["is_rare", "year_text"], end=allocation)
    layout = layout.select(
        "year_text",
        "tasks",
        floor((col("end") - allocation) / bin_size).alias("first_task"),
    )
    # The partition id in the salt spreads exact duplicates. Unlike a random number, it is stable across task retries.
    df = df.withColumn("lot", F.hash(spark_partition_id(), *df.columns))
    partition_id = col("first_task") + pmod("lot", "tasks")
    # Use at least two partitions, because Spark runs a union of single-partition inputs as one task.
    n_partitions = max(2, math.ceil(totals["end"] / bin_size))
    return lookup_join(df, layout, "year_text").repartitionById(
        n_partitions, partition_id.cast("int")
    )
