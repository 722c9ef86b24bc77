"""A catalog database of external Parquet tables with lineage tracking.

Every write goes to a new directory, and the table or partition location is updated only once the write completes. As a
result, readers see either the old or the new data, a table can be computed from itself, and partial output of a failed
job is never visible. A change that spans several partitions needs its own commit protocol; see `FactTable`.

All state is stored in the catalog, so a new process can resume from an earlier one if the catalog is persistent, such
as a Hive metastore. Each table supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwise.scratch import scratch_database, scratch_path
from seatwise.sources import storage

# Partition column values, in the order the table declares the columns.
Partition = tuple[str, ...]

_PROPERTY_PREFIX = "seatwise."


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"Names may hold only letters, digits and underscores: {name!r}"
        )
    return name.lower()


def validate_label(label: str) -> str:
    """Validate that a run, delivery or partition label is safe to use in a path, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", label):
        raise ValueError(
            f"Labels may hold only letters, digits, dots, dashes and underscores: {label!r}"
        )
    return label


class Warehouse:
    """A catalog database, created if it does not exist. Uses the catalog's default path if `location` is omitted."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _normalize_identifier(database)
        requested_location = location and storage.qualify_path(spark, location)
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{self.database}`"
        spark.sql(
            f"{create_sql} LOCATION :folder" if requested_location else create_sql,
            {"folder": requested_location},
        )
        self.location = unquote(spark.catalog.getDatabase(self.database).locationUri)
        if requested_location and requested_location != self.location:
            raise ValueError(
                f"Database {self.database} already exists at {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_database(), scratch_path(spark, "warehouse"))

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{_normalize_identifier(name)}`"

    def has(self, name: str) -> bool:
        """Return whether the table exists. Tables are registered in the catalog only once fully written."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def table(self, name: str) -> DataFrame:
        """Read a table, refreshing it first to pick up writes from other sessions."""
        self.spark.catalog.refreshTable(self.full_name(name))
        return self.spark.table(self.full_name(name))

    def declare(
        self,
        name: str,
        schema: StructType,
        comment: str = "",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create an empty table, with the column comments of `schema`, unless it exists."""
        if not self.has(name):
            path = self._new_folder(name, "declared")
            storage.create_dir(self.spark, path)
            self._create(name, schema, comment, path, partition_by)

    def define_view(self, name: str, query: str, comment: str = "") -> None:
        """Create a view, or atomically replace its query while preserving its comment and properties."""
        metadata = self._describe(name)
        if not metadata:
            properties_clause = (
                f"TBLPROPERTIES ('{_PROPERTY_PREFIX}version' = 'declared')"
            )
            escaped_comment = comment.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE VIEW {self.full_name(name)} COMMENT '{escaped_comment}' {properties_clause} AS {query}"
            )
        elif metadata["view_text"] != query:
            self.spark.sql(f"ALTER VIEW {self.full_name(name)} AS {query}")

    def replace(
        self,
        name: str,
        df: DataFrame,
        comment: str | None = None,
        run: str = "stored",
        sources: Mapping[str, str] | None = None,
        partition_col: str | None = None,
    ) -> DataFrame:
        """Create or overwrite a table with `df` and return the stored table.

        If `comment` is omitted, the existing one is kept. `run` labels the data and is committed atomically with it.
        `sources` holds the `versions` of the upstream tables; see `is_current`.

        `partition_col` becomes the last column, with one subdirectory per value to allow partition pruning. Spark
        discovers these partitions by listing files rather than from the catalog, so the overwrite is still atomic.
        """
        table = self.full_name(name)
        old_metadata = self._describe(name)
        path = self._new_folder(name, run)
        if partition_col:
            df = df.select(*df.drop(partition_col).columns, partition_col)
            self._write(df, path, [partition_col])
        else:
            self._write(df, path)
        comment = old_metadata.get("comment", "") if comment is None else comment
        # Hex-encode because Spark redacts any property containing a word such as "url", even within a table name.
        lineage = json.dumps(sources).encode().hex() if sources else ""
        if (
            old_metadata
            and self.spark.table(table).dtypes == df.dtypes
            and "partition_columns" not in old_metadata
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :folder", {"folder": path}
            )
            if comment != old_metadata.get("comment", ""):
                self.spark.sql(
                    f"COMMENT ON TABLE {table} IS :comment", {"comment": comment}
                )
            if lineage != _extract_properties(old_metadata).get("sources", ""):
                self.note(name, {"sources": lineage})
        else:
            if old_metadata:
                self.drop(name)
            self._create(name, df.schema, comment, path, lineage=lineage)
        # Retain the previous version for queries that are still reading it.
        storage.delete_owned_dirs(
            self.spark, self._home(name), keep=[path, old_metadata.get("location")]
        )
        return self.spark.table(table)

    def store_if_absent(self, name: str, df: DataFrame, comment: str = "") -> DataFrame:
        """Write `df` unless the table already exists, and return the table."""
        return self.table(name) if self.has(name) else self.replace(name, df, comment)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its files; see `unused_folders`."""
        if self._describe(name):
            self.spark.sql(f"DROP TABLE {self.full_name(name)}")

    def folder_of(self, name: str) -> str:
        """Return the table's current location."""
        return self._describe(name)["location"]

    def comment_of(self, name: str) -> str:
        """Return the table comment."""
        return self._describe(name).get("comment", "")

    def run_of(self, name: str) -> str | None:
        """Return the `run` that wrote the table's current data, or None if the table does not exist."""
        metadata = self._describe(name)
        return storage.get_dir_label(metadata["location"]) if metadata else None

    def version_of(self, name: str) -> str:
        """Return a version id that changes whenever a table is overwritten or a fact table is modified."""
        metadata = self._describe(name)
        return (
            _extract_properties(metadata).get("version")
            or metadata.get("location", "absent").rpartition("/")[2]
        )

    def versions(self, names: Iterable[str]) -> dict[str, str]:
        """Return the current version of each table."""
        return {name: self.version_of(name) for name in names}

    def sources_of(self, name: str) -> dict[str, str]:
        """Return the upstream tables and their versions at the time this table was computed."""
        return json.loads(bytes.fromhex(self.notes(name).get("sources", "")) or "{}")

    def is_current(self, name: str) -> bool:
        """Return whether all direct and transitive upstream tables are unchanged since this table was computed."""
        sources = self.sources_of(name)
        return sources == self.versions(sources) and all(map(self.is_current, sources))

    def put_partitions(
        self,
        name: str,
        df: DataFrame,
        replacing: Collection[Partition] = (),
        rows_per_file: int = 0,
    ) -> None:
        """Add or overwrite the partitions of `df` in an existing table, and drop any others listed in `replacing`.

        Not atomic across partitions: additions come first and drops last. Rerun it to complete an interrupted write.
        """
        table = self.full_name(name)
        metadata = self._describe(name)
        partition_cols = metadata["partition_columns"]
        columns = [column["name"] for column in metadata["columns"]]
        path = self._new_folder(name, "partitions")
        self._write(df.select(*columns), path, partition_cols, rows_per_file)
        written = {
            _parse_partition_path(subdir, partition_cols): subdir
            for subdir in storage.list_subdirs(self.spark, path, len(partition_cols))
        }
        existing = set(self.partitions(name))

        if added := sorted(written.keys() - existing):
            clauses = " ".join(
                f"{_format_partition_spec(partition_cols, partition)} LOCATION :at{n}"
                for n, partition in enumerate(added)
            )
            self.spark.sql(
                f"ALTER TABLE {table} ADD {clauses}",
                {f"at{n}": written[p] for n, p in enumerate(added)},
            )
        for partition in sorted(written.keys() & existing):
            self.spark.sql(
                f"ALTER TABLE {table} {_format_partition_spec(partition_cols, partition)} SET LOCATION :at",
                {"at": written[partition]},
            )
        self.drop_partitions(name, set(replacing) - written.keys())
        if not written:
            storage.discard(self.spark, path)

    def add_subfolder(self, name: str, df: DataFrame, partition_value: str) -> None:
        """Add `df` under a new value of an existing table's first partition column, using a single rename.

        The files land inside the table directory, so a file stream on that directory reads each row once. If
        interrupted, call `find_subfolders` to finish registering the partition.
        """
        metadata = self._describe(name)
        partition_col, *subpartition_cols = metadata["partition_columns"]
        staging_dir = self._new_folder(name, "pending")
        self._write(df, staging_dir, subpartition_cols)
        storage.rename(
            self.spark,
            staging_dir,
            f"{metadata['location']}/{partition_col}={validate_label(partition_value)}",
        )
        self.find_subfolders(name)

    def find_subfolders(self, name: str) -> None:
        """Discover the partitions in the table directory and register them in the catalog."""
        self.spark.catalog.recoverPartitions(self.full_name(name))

    def partitions(self, name: str) -> list[Partition]:
        """Return the table's partitions, or an empty list if it does not exist."""
        rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.full_name(name)}").collect()
            if self.has(name)
            else []
        )
        return [
            tuple(part.partition("=")[2] for part in row.partition.split("/"))
            for row in rows
        ]

    def drop_partitions(self, name: str, partitions: Collection[Partition]) -> None:
        """Drop partitions from an existing table without deleting their files; see `unused_folders`."""
        if partitions:
            partition_cols = self._describe(name)["partition_columns"]
            specs = ", ".join(
                _format_partition_spec(partition_cols, partition)
                for partition in sorted(partitions)
            )
            self.spark.sql(f"ALTER TABLE {self.full_name(name)} DROP IF EXISTS {specs}")

    def notes(self, name: str) -> dict[str, str]:
        """Return the `seatwise.` properties of a table or view, without the prefix."""
        return _extract_properties(self._describe(name))

    def note(self, name: str, properties: Mapping[str, str]) -> None:
        """Set properties on a table or view in a single catalog write."""
        object_type = "VIEW" if self._describe(name)["type"] == "VIEW" else "TABLE"
        assignments = ", ".join(f":key{n} = :value{n}" for n in range(len(properties)))
        params = {}
        for n, (key, value) in enumerate(properties.items()):
            params |= {f"key{n}": _PROPERTY_PREFIX + key, f"value{n}": value}
        self.spark.sql(
            f"ALTER {object_type} {self.full_name(name)} SET TBLPROPERTIES ({assignments})",
            params,
        )

    def is_done(self, name: str, step: str) -> bool:
        """Return whether this or an earlier run has completed `step` on the table."""
        return f"done.{step}" in self.notes(name)

    def mark_done(self, name: str, step: str) -> None:
        """Mark a step as completed in the table properties so that a restart skips it."""
        self.note(name, {f"done.{step}": "true"})

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream writing to an existing table. Recreating the table resets it."""
        checkpoint_dir = self.notes(name).get("checkpoint")
        if checkpoint_dir is None:
            checkpoint_dir = f"checkpoint-{uuid.uuid4().hex}"
            self.note(name, {"checkpoint": checkpoint_dir})
        return f"{self._home(name)}/{checkpoint_dir}"

    def unused_folders(self) -> list[str]:
        """List orphaned directories: overwritten data and the partial output of interrupted jobs.

        The library never deletes files written by another process. This list is meant for a retention job and must be
        computed while no job is writing.
        """
        referenced_dirs = set()
        for table in (
            self.spark.sql(f"SHOW TABLES IN `{self.database}`")
            .filter("NOT isTemporary")
            .collect()
        ):
            referenced_dirs |= self._folders_in_use(table.tableName)
        all_dirs = storage.list_subdirs(self.spark, self.location, depth=2)
        return [
            path
            for path in all_dirs
            if re.search(r"-[0-9a-f]{32}$", path) and path not in referenced_dirs
        ]

    def _folders_in_use(self, name: str) -> set[str]:
        metadata = self._catalog_entry(name)
        paths = {metadata.get("location")}
        if checkpoint := _extract_properties(metadata).get("checkpoint"):
            paths.add(f"{self._home(name)}/{checkpoint}")
        if partition_cols := metadata.get("partition_columns"):
            locations = (
                self._catalog_entry(name, _format_partition_spec(partition_cols, part))[
                    "location"
                ]
                for part in self.partitions(name)
            )
            paths.update(
                location.rsplit("/", len(partition_cols))[0] for location in locations
            )
        return paths

    def _home(self, name: str) -> str:
        return f"{self.location}/{_normalize_identifier(name)}"

    def _new_folder(self, name: str, label: str) -> str:
        return storage.allocate_dir_path(self._home(name), validate_label(label))

    def _write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> None:
        df.write.partitionBy(*partition_by).option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)

    def _create(
        self,
        name: str,
        schema: StructType,
        comment: str,
        path: str,
        partition_cols: Sequence[str] = (),
        lineage: str = "",
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.full_name(name)} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
            f" COMMENT :comment LOCATION :folder TBLPROPERTIES ('{_PROPERTY_PREFIX}sources' = :lineage)",
            {"comment": comment, "folder": path, "lineage": lineage},
        )

    def _catalog_entry(self, name: str, partition_spec: str = "") -> dict[str, Any]:
        (row,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.full_name(name)} {partition_spec} AS JSON"
        ).collect()
        return json.loads(row[0])

    def _describe(self, name: str) -> dict[str, Any]:
        """Return catalog metadata for a table created by this library, or an empty dict if it does not exist."""
        if not self.has(name):
            return {}
        metadata = self._catalog_entry(name)
        is_owned_view = metadata["type"] == "VIEW" and "version" in _extract_properties(
            metadata
        )
        is_owned_table = metadata["type"] == "EXTERNAL" and metadata[
            "location"
        ].startswith(f"{self._home(name)}/")
        if not (is_owned_view or is_owned_table):
            raise ValueError(
                f"{self.full_name(name)} was not created by this library and is left alone"
            )
        return metadata


def _extract_properties(metadata: Mapping[str, Any]) -> dict[str, str]:
    properties = metadata.get("table_properties", {})
    return {
        key.removeprefix(_PROPERTY_PREFIX): value
        for key, value in properties.items()
        if key.startswith(_PROPERTY_PREFIX)
    }


def _parse_partition_path(path: str, partition_cols: Sequence[str]) -> Partition:
    return tuple(
        part.partition("=")[2] for part in path.split("/")[-len(partition_cols) :]
    )


def _format_partition_spec(partition_cols: Sequence[str], partition: Partition) -> str:
    values = ", ".join(
        f"`{column}` = '{validate_label(value)}'"
        for column, value in zip(partition_cols, partition, strict=True)
    )
    return f"PARTITION ({values})"
