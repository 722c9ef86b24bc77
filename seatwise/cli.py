"""Load admission plans into a warehouse, apply updates, and build and publish reports."""

import argparse
import inspect
import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from seatwise.analytics import queries as analytics_queries
from seatwise.models import queries as model_queries
from seatwise.plans import build, cleaning, compaction, daily, intake, merges, publish
from seatwise.plans import queries as plan_queries
from seatwise.quality import queries as quality_queries
from seatwise.reports import drilldowns
from seatwise.reports import queries as report_queries
from seatwise.schemas import ADMISSION_LINES, ADMISSIONS, LOOKUP_TABLES, NULL_TOKEN
from seatwise.scratch import clear_scratch
from seatwise.session import build_session
from seatwise.sources import landing, storage, transfers
from seatwise.sources.delimited import CONTROL_A, TAB, read_delimited, write_delimited
from seatwise.sources.facts import FACTS, FactTable
from seatwise.sources.jdbc import Database
from seatwise.sources.warehouse import Warehouse
from seatwise.streaming import corrections, ingest, totals
from seatwise.streaming.io import await_all, read_inbox

# Never pass a password as an argument: arguments are visible in process lists and in Spark's event log.
PASSWORD_ENV_VAR = "SEATWISE_DB_PASSWORD"

# Maps each stream name to its job and input schema.
_STREAMS = {
    "load": (ingest.load_admissions, ADMISSION_LINES),
    "distinct-lines": (ingest.drop_repeated_lines, ADMISSION_LINES),
    "seats-by-origin": (totals.seats_by_origin, ADMISSION_LINES),
    "top-majors": (totals.top_majors, ADMISSIONS),
    "cohort-share": (totals.cohort_share, ADMISSION_LINES),
    "daily-deliveries": (totals.daily_deliveries, ADMISSION_LINES),
    "current-seats": (corrections.current_seats, ADMISSION_LINES),
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a data directory, keyed by name."""
    modules = (
        report_queries,
        drilldowns,
        analytics_queries,
        quality_queries,
        model_queries,
        plan_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    password = (
        args.password_file.read_text().rstrip("\r\n")
        if args.password_file
        else os.getenv(PASSWORD_ENV_VAR)
    )
    return Database(spark, args.url, args.user, password, dict(args.jdbc_option))


def _get_publish_targets(args: argparse.Namespace) -> Sequence[publish.Target]:
    return (
        publish.targets_of(dict(args.target), args.writers)
        if args.target
        else publish.DASHBOARD
    )


def _read_deliveries(
    fact_table: FactTable, args: argparse.Namespace
) -> Iterable[tuple[str | None, DataFrame]]:
    """Return (name, lines) for each delivery, from a Parquet table or from new files in a landing directory."""
    if args.landing:
        return intake.new_receipts(fact_table, args.landing)
    return [
        (
            args.delivery,
            fact_table.warehouse.spark.read.schema(ADMISSION_LINES).parquet(args.lines),
        )
    ]


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery, then rebuild and publish the served reports. Safe to rerun after an interruption."""
    database = _get_database(spark, args)
    targets = _get_publish_targets(args)
    publish.check_ready(spark, [args.input, args.provinces], database)
    lookup_tables = {
        "province_name": read_delimited(
            spark, args.provinces, LOOKUP_TABLES["province_name"]
        )
    }
    publish.load_report_publish(
        args.input,
        _get_warehouse(spark, args),
        lookup_tables,
        database,
        targets,
        args.delivery,
    )


def _intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, validate and merge new text files, clean the facts, rebuild all reports and publish selected ones."""
    warehouse = _get_warehouse(spark, args)
    database = _get_database(spark, args)
    daily.intake_clean_publish(
        args.landing,
        warehouse,
        database,
        _get_publish_targets(args),
        args.university,
        args.discipline,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append plan files to the fact table."""
    transfers.load_admissions(_get_warehouse(spark, args), args.input, args.delivery)


def _receive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new text files from a landing directory as numbered lines with their source file names."""
    landing.receive_files(_get_warehouse(spark, args), args.landing, args.escaped_names)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the valid lines of a delivery and quarantine the invalid ones."""
    fact_table = FactTable(_get_warehouse(spark, args))
    for delivery, lines_df in _read_deliveries(fact_table, args):
        intake.validate_delivery(fact_table.warehouse, lines_df, delivery)


def _load_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered files, skipping any whose content was already loaded under any file name."""
    fact_table = FactTable(_get_warehouse(spark, args))
    for delivery, lines_df in _read_deliveries(fact_table, args):
        intake.load_new_files(fact_table.warehouse, lines_df, delivery)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert corrections and new plans into the fact table by record id."""
    fact_table = FactTable(_get_warehouse(spark, args))
    for delivery, lines_df in _read_deliveries(fact_table, args):
        merges.merge_lines(fact_table, lines_df, delivery)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back files merged into the fact table, restoring the rows they replaced."""
    file_names_df = spark.createDataFrame(
        [(name,) for name in args.file], "file_name string"
    )
    merges.withdraw_files(FactTable(_get_warehouse(spark, args)), file_names_df)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the fact table's small files, dropping rows superseded by merges."""
    compaction.compact(FactTable(_get_warehouse(spark, args)), args.rows_per_file)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair and clean the facts and write them to a separate table."""
    if args.compare:
        cleaning.compare_cleaned_reports(
            _get_warehouse(spark, args), name=args.name
        ).write.parquet(args.compare)
    else:
        cleaning.store_cleaned(_get_warehouse(spark, args), name=args.name)


def _reload_year(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite one admission year of the fact table with that year's rows from the plan files."""
    FactTable(_get_warehouse(spark, args)).replace_year(
        read_delimited(spark, args.input), args.year
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the given lookup tables and plan files, and rebuild the reports on seats."""
    warehouse = _get_warehouse(spark, args)
    transfers.load_lists(warehouse, dict(args.list))
    if args.input:
        delivery = args.delivery or transfers.delivery_at(warehouse, args.input)
        build.refresh_reports(warehouse, read_delimited(spark, args.input), delivery)
    else:
        build.rebuild_reports(warehouse, facts=args.facts)


def _build_provinces(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the given lookup tables, and rebuild the reports on locations, disciplines and admission ratios."""
    build.build_province_reports(
        _get_warehouse(spark, args),
        dict(args.list),
        args.university,
        args.discipline,
        args.facts,
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build only the missing seat reports, leaving completed ones unchanged."""
    warehouse = _get_warehouse(spark, args)
    lookup_tables = build.stored_lists(warehouse)
    build.build_missing_reports(
        warehouse,
        FactTable(warehouse).read(),
        lookup_tables,
        stored=[FACTS, *lookup_tables],
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert stored reports into the serving database, unless they are stale."""
    publish.export_reports(
        _get_warehouse(spark, args),
        _get_database(spark, args),
        _get_publish_targets(args),
        args.replace,
    )


def _csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the stored reports as CSV result files, unless they are stale."""
    publish.write_result_files(_get_warehouse(spark, args), args.output)


def _dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the fact table as delimited text."""
    write_delimited(
        FactTable(_get_warehouse(spark, args)).read(),
        args.output,
        args.separator,
        replace=args.replace,
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a database table into the warehouse."""
    import_args = _get_database(spark, args), args.table, _get_warehouse(spark, args)
    transfers.import_table(
        *import_args, args.name, args.split_by, args.readers, dict(args.column_type)
    )


def _import_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally sync a database table into the warehouse, reading only changed rows."""
    import_args = (
        _get_database(spark, args),
        args.table,
        _get_warehouse(spark, args),
        args.key,
        args.changed_at,
    )
    transfers.import_changes(
        *import_args,
        args.name,
        args.readers,
        dict(args.column_type),
        find_deleted=args.find_deleted,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert a warehouse table into a database table."""
    source_table = args.name or args.table
    database = _get_database(spark, args)
    transfers.export_table(
        _get_warehouse(spark, args),
        source_table,
        database,
        args.table,
        args.writers,
        args.replace,
        args.atomic,
    )


def _export_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a delimited file, or a directory of them, to a database table."""
    database = _get_database(spark, args)
    null_tokens = (args.text_null, args.number_null)
    transfers.export_files(
        args.input,
        database,
        args.table,
        args.separator,
        args.writers,
        *null_tokens,
        args.atomic,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream updates into a live table from the ingested lines or from Parquet files arriving in a directory."""
    warehouse, (job, schema) = _get_warehouse(spark, args), _STREAMS[args.name]
    if not args.inbox and schema != ADMISSION_LINES:
        raise ValueError(
            f"{args.name} reads plan records, not lines, and needs an --inbox"
        )
    stream_df = read_inbox(
        spark,
        args.inbox or landing.inbox_of(warehouse),
        schema,
        partitions=args.partitions,
    )
    lookup_tables = (
        {"cohort": warehouse.table(args.cohort)} if job is totals.cohort_share else {}
    )
    await_all(job(stream_df, warehouse, every=args.every, **lookup_tables))


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List orphaned warehouse directories and backups of overwritten text outputs."""
    backups = [
        backup
        for directory in args.outputs
        for backup in storage.list_backups(spark, directory)
    ]
    for directory in _get_warehouse(spark, args).unused_folders() + backups:
        print(directory)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a directory of Parquet tables."""
    result_df = available_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _key_value_arg_options(metavar: str) -> dict:
    return {"type": _pair, "action": "append", "default": [], "metavar": metavar}


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", help="folder of the warehouse; by default the catalog chooses"
    )
    warehouse_parser.add_argument(
        "--database", default="seatwise", help="its name in the catalog"
    )
    jdbc_parser = argparse.ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--url", required=True, help="JDBC address of the database"
    )
    jdbc_parser.add_argument("--user")
    jdbc_parser.add_argument(
        "--password-file",
        type=Path,
        help=f"file with the password; by default ${PASSWORD_ENV_VAR}",
    )
    jdbc_parser.add_argument("--jdbc-option", **_key_value_arg_options("KEY=VALUE"))
    delivery_parser = argparse.ArgumentParser(add_help=False)
    delivery_parser.add_argument(
        "--delivery", help="name under which the input is loaded only once"
    )
    lines_parser = argparse.ArgumentParser(add_help=False)
    source_group = lines_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing",
        help="folder of tab-separated files, of which the new ones are taken",
    )
    source_group.add_argument(
        "--lines", help="Parquet file or folder of delivered lines"
    )
    lookup_parser = argparse.ArgumentParser(add_help=False)
    lookup_parser.add_argument(
        "--list",
        **_key_value_arg_options("NAME=PATH"),
        help=f"tab-separated files of: {', '.join(LOOKUP_TABLES)}",
    )
    targets_parser = argparse.ArgumentParser(add_help=False)
    targets_parser.add_argument(
        "--target",
        **_key_value_arg_options("TABLE=REPORT"),
        help="what to publish; by default the dashboard",
    )
    targets_parser.add_argument(
        "--writers", type=int, default=1, help="parallel writers for each --target"
    )
    disciplines_parser = argparse.ArgumentParser(add_help=False)
    disciplines_parser.add_argument(
        "--university", help="report this university's first-class disciplines"
    )
    disciplines_parser.add_argument(
        "--discipline",
        help="report the universities that are first-class in this discipline",
    )
    import_parser = argparse.ArgumentParser(add_help=False)
    import_parser.add_argument("--table", required=True)
    import_parser.add_argument("--name", help="name in the warehouse, if it differs")
    import_parser.add_argument("--readers", type=int, default=1)
    import_parser.add_argument(
        "--column-type",
        **_key_value_arg_options("COLUMN=TYPE"),
        help="convert a column, such as changed=timestamp",
    )
    export_parser = argparse.ArgumentParser(add_help=False)
    export_parser.add_argument("--table", required=True)
    export_parser.add_argument("--writers", type=int, default=1)
    export_parser.add_argument(
        "--atomic",
        action="store_true",
        help="all rows or none, by way of a staging table",
    )

    parser = argparse.ArgumentParser(prog="seatwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            handler=handler, uses_warehouse=warehouse_parser in parents
        )
        return subparser.add_argument

    add_argument = add_command(
        "run", _run, warehouse_parser, jdbc_parser, delivery_parser, targets_parser
    )
    add_argument("--input", required=True, help="file or folder of tab-separated plans")
    add_argument("--provinces", required=True, help="file with one region per line")

    add_argument = add_command(
        "intake",
        _intake,
        warehouse_parser,
        jdbc_parser,
        targets_parser,
        disciplines_parser,
    )
    add_argument(
        "--landing",
        required=True,
        help="folder in which tab-separated plan files arrive",
    )

    add_argument = add_command("load", _load, warehouse_parser, delivery_parser)
    add_argument(
        "--input",
        required=True,
        nargs="+",
        help="files or folders of tab-separated plans",
    )

    add_argument = add_command("receive", _receive, warehouse_parser)
    add_argument("--landing", required=True, help="folder in which text files arrive")
    add_argument(
        "--escaped-names",
        action="store_true",
        help="the file names are percent-encoded",
    )

    add_command("validate", _validate, warehouse_parser, lines_parser, delivery_parser)
    add_command("load-new", _load_new, warehouse_parser, lines_parser, delivery_parser)
    add_command("merge", _merge, warehouse_parser, lines_parser, delivery_parser)

    add_argument = add_command("withdraw", _withdraw, warehouse_parser)
    add_argument("--file", required=True, nargs="+", help="names of merged files")

    add_argument = add_command("reload-year", _reload_year, warehouse_parser)
    add_argument(
        "--input",
        required=True,
        nargs="+",
        help="files or folders of tab-separated plans",
    )
    add_argument("--year", required=True)

    add_argument = add_command("compact", _compact, warehouse_parser)
    add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)

    add_argument = add_command("clean", _clean, warehouse_parser)
    add_argument(
        "--name", default=cleaning.CLEANED_FACTS, help="name of the cleaned table"
    )
    add_argument(
        "--compare",
        help="new folder for each cleaned report figure beside the raw one, as Parquet",
    )

    facts_parser = argparse.ArgumentParser(add_help=False)
    source_group = facts_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--input", help="file or folder of tab-separated plans to append first"
    )
    source_group.add_argument(
        "--facts",
        default=FACTS,
        help="the fact table to report on, such as a cleaned one",
    )
    add_command(
        "build", _build, warehouse_parser, delivery_parser, lookup_parser, facts_parser
    )

    add_argument = add_command(
        "build-provinces",
        _build_provinces,
        warehouse_parser,
        lookup_parser,
        disciplines_parser,
    )
    add_argument(
        "--facts",
        default=FACTS,
        help="the fact table to report on, such as a cleaned one",
    )

    add_command("resume", _resume, warehouse_parser)

    add_argument = add_command(
        "publish", _publish, warehouse_parser, jdbc_parser, targets_parser
    )
    add_argument(
        "--replace",
        action="store_true",
        help="replace the tables' rows instead of appending",
    )

    add_argument = add_command("csv", _csv, warehouse_parser)
    add_argument(
        "--output", required=True, help="folder that gets one subfolder per report"
    )

    add_argument = add_command("dump", _dump, warehouse_parser)
    add_argument("--output", required=True)
    add_argument("--separator", default=TAB)
    add_argument(
        "--replace",
        action="store_true",
        help="take the place of an earlier output, which is kept as a backup",
    )

    add_argument = add_command(
        "import", _import, warehouse_parser, jdbc_parser, import_parser
    )
    add_argument("--split-by", help="integer column that several readers share out")

    add_argument = add_command(
        "import-changes", _import_changes, warehouse_parser, jdbc_parser, import_parser
    )
    add_argument("--key", required=True, help="the primary key, an integer")
    add_argument(
        "--changed-at",
        required=True,
        help="column with the time of each row's last change",
    )
    add_argument(
        "--find-deleted",
        action="store_true",
        help="also read all keys, and drop the rows that are gone",
    )

    add_argument = add_command(
        "export", _export, warehouse_parser, jdbc_parser, export_parser
    )
    add_argument("--name", help="name in the warehouse, if it differs")
    add_argument(
        "--replace",
        action="store_true",
        help="replace the table's rows instead of appending",
    )

    add_argument = add_command(
        "export-files", _export_files, jdbc_parser, export_parser
    )
    add_argument("--input", required=True)
    add_argument("--separator", default=CONTROL_A)
    add_argument("--text-null", default=NULL_TOKEN)
    add_argument("--number-null", default=NULL_TOKEN)

    add_argument = add_command("stream", _stream, warehouse_parser)
    add_argument("name", choices=_STREAMS)
    add_argument(
        "--inbox",
        help="folder in which Parquet files arrive; by default the received lines are read",
    )
    add_argument(
        "--every",
        help='interval such as "1 minute"; without it the stream works off what is there and ends',
    )
    add_argument(
        "--partitions",
        type=int,
        help="of the stream's state; a few are enough for totals with few keys",
    )
    add_argument(
        "--cohort",
        default="name_985",
        help="the stored list that cohort-share reports on",
    )

    add_argument = add_command("unused", _unused, warehouse_parser)
    add_argument(
        "--outputs", nargs="+", default=[], help="folders that hold text or CSV outputs"
    )

    add_argument = add_command("query", _query)
    add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are printed",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using `spark`, or a new session if none is given."""
    args = _build_parser().parse_args(argv)
    if spark:
        args.handler(spark, args)
        return
    with build_session(lasting_catalog=args.uses_warehouse) as session:
        try:
            args.handler(session, args)
        finally:
            clear_scratch(session)
