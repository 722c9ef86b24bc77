"""Streaming jobs that ingest delivered lines into tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, replace, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from seatwise.schemas import ADMISSION_COLUMNS
from seatwise.sources.delimited import TAB, parse_lines
from seatwise.sources.warehouse import Warehouse
from seatwise.streaming.io import append_to_table

LIVE_ADMISSIONS = "live_admissions"
MALFORMED_LINES = "live_malformed_lines"
DISTINCT_LINES = "live_distinct_lines"


def load_admissions(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> list[StreamingQuery]:
    """Append lines with exactly 18 fields to a fact table, and quarantine the others unchanged.

    Each sink has its own query and checkpoint, so both keep exactly-once semantics across restarts.
    """
    n_tabs = octet_length("line") - octet_length(replace("line", lit(TAB)))
    is_valid = n_tabs == len(ADMISSION_COLUMNS) - 1
    facts_df = parse_lines(lines.filter(is_valid)).select("line_id", *ADMISSION_COLUMNS)
    malformed_df = lines.filter(~is_valid)
    return [
        append_to_table(
            facts_df,
            warehouse,
            LIVE_ADMISSIONS,
            "Plan records, loaded as they arrive",
            every,
        ),
        append_to_table(
            malformed_df,
            warehouse,
            MALFORMED_LINES,
            "Lines without exactly 18 fields",
            every,
        ),
    ]


def drop_repeated_lines(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate on (issued_at, line) and append the result, regardless of how late duplicates arrive.

    The state store holds a SHA-256 digest of each line instead of its text.
    """
    lines_df = lines.select("issued_at", "line")
    deduplicated_df = (
        lines_df.mapInArrow(_deduplicate_within_partition, lines_df.schema)
        .withColumn("digest", unhex(sha2("line", 256)))
        .dropDuplicates(["issued_at", "digest"])
        .drop("digest")
    )
    return append_to_table(
        deduplicated_df, warehouse, DISTINCT_LINES, "Every delivered line, once", every
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit shuffle skew, as streaming `dropDuplicates` has no map-side combine."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
