"""The stored fact table: 18 string columns, updated through numbered, atomic commits.

Rows are stored in `<name>_rows`, partitioned by admission year and commit number. A load or a merge writes only its own
rows, and a merge also records the ids whose earlier rows it supersedes. Those rows are filtered out on read until
compaction removes them. A commit takes effect with the single catalog write that records its number, and the view
`<name>` exposes the current rows to SQL users.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from seatwise.concurrency import map_concurrently
from seatwise.functions.numbers import is_year
from seatwise.operators.joins import broadcast_limit
from seatwise.operators.sieve import build_bloom_filter_sql
from seatwise.schemas import ADMISSION_COLUMNS, ADMISSIONS
from seatwise.session import default_setting
from seatwise.sources.warehouse import Warehouse, validate_label

FACTS = "admissions"

# Partition value for loads that were not partitioned by year. Compaction empties this partition.
MIXED_PARTITION = "mixed"

_COMMENT = "Planned intake per university, major, province and track"
_CHANGE_NO = StructField(
    "change_no", IntegerType(), True, {"comment": "The change that wrote the row"}
)
_SOURCE_FILE = StructField(
    "source_file", StringType(), True, {"comment": "The file of a merged line"}
)
_LOADED_IN = StructField(
    "loaded_in",
    IntegerType(),
    True,
    {"comment": "Its load; null if merged or restored"},
)
_PLAN_YEAR = StructField(
    "plan_year",
    StringType(),
    True,
    {"comment": "A year of four digits, other, or mixed"},
)
_FACT_SCHEMA = StructType(
    [*ADMISSIONS, _SOURCE_FILE, _LOADED_IN, _PLAN_YEAR, _CHANGE_NO]
)
_LINE_ORDER_SCHEMA = StructType().add("time", "timestamp").add("line_id", "long")
_VERSION_SCHEMA = StructType(
    [*ADMISSIONS, _SOURCE_FILE, _LOADED_IN, *_LINE_ORDER_SCHEMA, _CHANGE_NO]
)

# Auxiliary tables named `<name>_<kind>`. Their entries become visible with the commit that wrote them.
_TRACKING_TABLES = {
    "superseded": (
        "Ids whose rows of earlier changes no longer count",
        StructType([ADMISSIONS["id"], _CHANGE_NO]),
    ),
    "withdrawn": (
        "Files that were taken back out",
        StructType([_SOURCE_FILE, _CHANGE_NO]),
    ),
    "versions": (
        "Every merged line, and the replaced rows that compaction has taken out",
        _VERSION_SCHEMA,
    ),
}

# Approximate broadcast overhead per id, excluding the string itself.
_BYTES_PER_ID = 32

# Concurrent file writers per task, one per year. By default a task would sort all its rows and spill to disk.
_MAX_OPEN_FILES = 16
_OPEN_FILES_CONFIG = ("spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES))


def resolve_delivery_name(name: str | None = None) -> str:
    """Validate and return the delivery name, or generate one if none is given."""
    return uuid.uuid4().hex if name is None else validate_label(name)


def year_partition() -> Column:
    """Return the `plan_year` value for rows that are partitioned by year."""
    return when(is_year(col("year")), col("year")).otherwise("other")


@dataclass(frozen=True)
class Snapshot:
    """Table state as of commit `change_no`. Its size grows with the number of years, not the number of commits."""

    change_no: int = 0
    # Per year, the last commit that rewrote all its rows and the last commit that reloaded it.
    rewritten: dict[str, int] = field(default_factory=dict)
    reloaded: dict[str, int] = field(default_factory=dict)
    # The last compaction commit, and the size of the ids superseded since.
    compacted: int = 0
    superseded_bytes: int = 0
    # The last commit that superseded ids, if it left too many to broadcast. Enables the Bloom filter.
    sieved: int = 0


class FactTable:
    """A warehouse fact table, created with its column comments if it does not exist."""

    def __init__(self, warehouse: Warehouse, name: str = FACTS):
        self.warehouse = warehouse
        self.name = name
        self._rows = f"{name}_rows"
        if not warehouse.has(name):
            warehouse.declare(
                self._rows,
                _FACT_SCHEMA,
                f"Storage of {name}; read that instead",
                ["plan_year", "change_no"],
            )
            self._settle(Snapshot())

    def read(self, *extra_columns: str) -> DataFrame:
        """Read the 18 columns plus any requested storage columns, isolated from later appends and merges."""
        return self.warehouse.spark.sql(
            self._query(self.snapshot(), [*ADMISSION_COLUMNS, *extra_columns])
        )

    def read_stored(self) -> DataFrame:
        """Read both current and superseded rows, with all storage columns."""
        return self.warehouse.spark.sql(self._stored(self.snapshot()))

    def read_superseded(self) -> DataFrame:
        """Read only the superseded rows of `read_stored`."""
        snapshot = self.snapshot()
        df = self.warehouse.spark.sql(
            self._query(snapshot, _FACT_SCHEMA.names, join="SEMI")
        )
        return df if snapshot.superseded_bytes else df.limit(0)

    def ledger(self, kind: str) -> DataFrame:
        """Read the committed entries of the `versions` or `withdrawn` tracking table."""
        return self.warehouse.table(self._declared_ledger(kind)).filter(
            col("change_no") <= self.snapshot().change_no
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(
            **json.loads(self.warehouse.notes(self.name).get("snapshot", "{}"))
        )

    def deliveries(self) -> set[str]:
        """Return the names of the deliveries that have been appended or merged."""
        return {
            key.removeprefix("delivery.")
            for key in self.warehouse.notes(self.name)
            if key.startswith("delivery.")
        }

    def append(
        self, df: DataFrame, delivery: str | None = None, by_year: bool = True
    ) -> bool:
        """Append rows and return whether they were added. Appending a named delivery is idempotent.

        Each task writes one file per year. For input with many small partitions, disable `by_year`: each task then
        writes a single file, and the next compaction partitions the rows by year.
        """
        snapshot = self._begin()
        if delivery is not None and validate_label(delivery) in self.deliveries():
            return False
        self._store(
            snapshot,
            df.select(*ADMISSION_COLUMNS, lit(snapshot.change_no).alias("loaded_in")),
            by_year=by_year,
        )
        self._commit(snapshot, delivery)
        return True

    def replace_year(self, df: DataFrame, year: str) -> None:
        """Overwrite a year with the matching rows of `df`, leaving it empty if none match."""
        if not re.fullmatch(r"[0-9]{4}", year):
            raise ValueError(f"A year is four digits: {year!r}")
        snapshot = self._begin()
        year_df = df.filter(col("year") == year)
        year_commit = {year: snapshot.change_no}
        self._store(
            snapshot,
            year_df.select(
                *ADMISSION_COLUMNS, lit(snapshot.change_no).alias("loaded_in")
            ),
        )
        self._commit(
            replace(
                snapshot,
                rewritten=snapshot.rewritten | year_commit,
                reloaded=snapshot.reloaded | year_commit,
            )
        )

    def supersede(
        self,
        ids_df: DataFrame,
        df: DataFrame,
        delivery: str | None = None,
        **tracking_dfs: DataFrame,
    ) -> None:
        """Replace all rows whose id is in `ids_df` with `df`, which must include `source_file`.

        No stored row is read or rewritten. The size of the ids is observed during the write.
        """
        snapshot = self._begin()
        observation = Observation()
        ids_df = ids_df.observe(
            observation, F.sum(octet_length("id") + _BYTES_PER_ID).alias("size")
        )
        self._store(
            snapshot,
            df.select(*ADMISSION_COLUMNS, "source_file"),
            {"superseded": ids_df, **tracking_dfs},
        )
        total_bytes = snapshot.superseded_bytes + (observation.get["size"] or 0)
        bloom_change_no = (
            snapshot.change_no
            if total_bytes > broadcast_limit(self.warehouse.spark)
            else 0
        )
        self._commit(
            replace(snapshot, superseded_bytes=total_bytes, sieved=bloom_change_no),
            delivery,
        )

    def split_mixed(self, years: Sequence[str], n_tasks: int) -> None:
        """Move `years` from the mixed partition to their own partitions in one pass, without changing query results.

        Unlisted years stay in the mixed partition, as do any beyond the number a task can write without sorting.
        Superseded rows in the mixed partition, which all come from loads, move to the `versions` table.
        """
        snapshot = self._begin()
        year = col("year")
        is_mixed = col("plan_year") == MIXED_PARTITION
        mixed_df = (
            self.read("source_file", "loaded_in", "plan_year")
            .filter(is_mixed)
            .coalesce(n_tasks)
        )
        tracking_dfs = (
            {"versions": self.read_superseded().filter(is_mixed)}
            if snapshot.superseded_bytes
            else {}
        )
        # Reserve one writer for the mixed partition and one because Spark sorts as soon as the limit is reached.
        should_move = year.isin(*years[: _MAX_OPEN_FILES - 2])
        self._store(
            snapshot,
            mixed_df,
            tracking_dfs,
            plan_year=when(should_move, year_partition()).otherwise(MIXED_PARTITION),
        )
        snapshot = replace(
            snapshot,
            rewritten=snapshot.rewritten | {MIXED_PARTITION: snapshot.change_no},
        )
        self._commit(snapshot, version=self.warehouse.version_of(self.name))

    def rewrite(
        self, years: Collection[str], df: DataFrame, rows_per_file: int
    ) -> None:
        """Rewrite `years` from `df`, which must contain exactly their current rows, with the storage columns.

        Every year with superseded rows must be included. Superseded rows from loads move to the `versions` table.
        """
        snapshot = self._begin()
        superseded_df = self.read_superseded().filter(col("loaded_in").isNotNull())
        self._store(
            snapshot,
            df,
            {"versions": superseded_df} if snapshot.superseded_bytes else {},
            rows_per_file,
        )
        rewritten = snapshot.rewritten | dict.fromkeys(years, snapshot.change_no)
        snapshot = replace(
            snapshot,
            rewritten=rewritten,
            compacted=snapshot.change_no,
            superseded_bytes=0,
        )
        self._commit(snapshot, version=self.warehouse.version_of(self.name))

    def recover(self) -> Snapshot:
        """Complete or roll back an interrupted commit and return the current snapshot. Runs before every write."""
        snapshot = self.snapshot()
        self._settle(snapshot)
        return snapshot

    def _begin(self) -> Snapshot:
        snapshot = self.recover()
        return replace(snapshot, change_no=snapshot.change_no + 1)

    def _store(
        self,
        snapshot: Snapshot,
        df: DataFrame,
        tracking_dfs: Mapping[str, DataFrame] | None = None,
        rows_per_file: int = 0,
        by_year: bool = True,
        plan_year: Column | None = None,
    ) -> None:
        def write_table(table: str) -> None:
            table_df, schema = writes[table]
            missing_columns = {
                name: lit(None).cast(schema[name].dataType)
                for name in set(schema.names) - set(table_df.columns)
            }
            table_df = table_df.withColumns(
                missing_columns | {"change_no": lit(snapshot.change_no)}
            )
            self.warehouse.put_partitions(table, table_df, rows_per_file=rows_per_file)

        if plan_year is None:
            plan_year = year_partition() if by_year else lit(MIXED_PARTITION)
        writes = {
            self._declared_ledger(kind): (table_df, _TRACKING_TABLES[kind][1])
            for kind, table_df in (tracking_dfs or {}).items()
        }
        writes[self._rows] = df.withColumn("plan_year", plan_year), _FACT_SCHEMA
        with default_setting(self.warehouse.spark, *_OPEN_FILES_CONFIG):
            map_concurrently(
                self.warehouse.spark, write_table, writes, at_once=len(writes)
            )

    def _commit(
        self,
        snapshot: Snapshot,
        delivery: str | None = None,
        version: str | None = None,
    ) -> None:
        properties = {
            "snapshot": json.dumps(asdict(snapshot)),
            "version": version or uuid.uuid4().hex,
        }
        if delivery is not None:
            properties[f"delivery.{validate_label(delivery)}"] = str(snapshot.change_no)
        self.warehouse.note(self.name, properties)
        self._settle(snapshot)

    def _settle(self, snapshot: Snapshot) -> None:
        """Point the view at a snapshot, and only then drop the unreferenced partitions."""
        warehouse = self.warehouse
        max_change_no = snapshot.change_no
        warehouse.define_view(
            self.name, self._query(snapshot, ADMISSION_COLUMNS), _COMMENT
        )
        partitions = warehouse.partitions(self._rows)
        unreferenced = [
            (year, n)
            for year, n in partitions
            if not snapshot.rewritten.get(year, 0) <= int(n) <= max_change_no
        ]
        warehouse.drop_partitions(self._rows, unreferenced)
        for kind in _TRACKING_TABLES:
            table, min_change_no = f"{self.name}_{kind}", (
                snapshot.compacted if kind == "superseded" else 0
            )
            unreferenced = [
                (n,)
                for (n,) in warehouse.partitions(table)
                if not min_change_no <= int(n) <= max_change_no
            ]
            warehouse.drop_partitions(table, unreferenced)

    def _declared_ledger(self, kind: str) -> str:
        comment, schema = _TRACKING_TABLES[kind]
        self.warehouse.declare(f"{self.name}_{kind}", schema, comment, ["change_no"])
        return f"{self.name}_{kind}"

    def _stored(self, snapshot: Snapshot) -> str:
        conditions = [f"change_no <= {snapshot.change_no}"]
        conditions += [
            f"(plan_year <> '{year}' OR change_no >= {n})"
            for year, n in sorted(snapshot.rewritten.items())
        ]
        conditions += [
            f"(plan_year <> '{MIXED_PARTITION}' OR change_no >= {n} OR `year` IS DISTINCT FROM '{year}')"
            for year, n in sorted(snapshot.reloaded.items())
        ]
        return f"SELECT * FROM {self.warehouse.full_name(self._rows)} WHERE {' AND '.join(conditions)}"

    def _query(
        self, snapshot: Snapshot, columns: Sequence[str], join: str = "ANTI"
    ) -> str:
        """Build the SQL that reads a snapshot, broadcasting the superseded ids if they fit the broadcast limit.

        Otherwise, only rows that pass a Bloom filter of those ids are shuffled, and AQE handles skewed ids.
        """
        select_list = ", ".join(f"`{name}`" for name in columns)
        stored_sql = f"({self._stored(snapshot)}) AS earlier"
        if not snapshot.superseded_bytes:
            return f"SELECT {select_list} FROM {stored_sql}"
        ids_sql = (
            f"SELECT * FROM {self.warehouse.full_name(f'{self.name}_superseded')}"
            f" WHERE change_no BETWEEN {snapshot.compacted} AND {snapshot.change_no}"
        )
        exact_join = f"LEFT {join} JOIN ({ids_sql}) AS later ON later.id = earlier.id AND later.change_no > earlier.change_no"
        if snapshot.superseded_bytes <= broadcast_limit(self.warehouse.spark):
            return f"SELECT /*+ BROADCAST(later) */ {select_list} FROM {stored_sql} {exact_join}"
        if not snapshot.sieved:
            return f"SELECT {select_list} FROM {stored_sql} {exact_join}"
        bloom_sql, might_contain = build_bloom_filter_sql(
            ids_sql, "id", snapshot.superseded_bytes // _BYTES_PER_ID
        )
        candidates_sql, unmatched_sql = (
            f"SELECT /*+ BROADCAST(sieve) */ {select_list} FROM {stored_sql}"
            f" LEFT {join_type} JOIN ({bloom_sql}) AS sieve ON {might_contain} AND earlier.change_no < {snapshot.sieved}"
            for join_type in ("SEMI", "ANTI")
        )
        return (
            f"{candidates_sql} {exact_join} UNION ALL {unmatched_sql}"
            if join == "ANTI"
            else f"{candidates_sql} {exact_join}"
        )


def read_facts(warehouse: Warehouse, name: str = FACTS) -> DataFrame:
    """Read a `FactTable`, or a plain table with the same columns, such as a cleaned copy."""
    is_plain_table = name != FACTS and not warehouse.has(f"{name}_rows")
    return (
        warehouse.table(name) if is_plain_table else FactTable(warehouse, name).read()
    )
