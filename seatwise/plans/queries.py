"""Entry points that run warehouse jobs on a data directory. Each uses a new warehouse and returns what it stored."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans import upkeep
from seatwise.reports.standard import REPORT_LOOKUPS
from seatwise.scratch import scratch_path
from seatwise.sources.delimited import read_lines
from seatwise.sources.facts import FactTable
from seatwise.sources.tables import read_table, read_tables
from seatwise.sources.warehouse import Warehouse


def plan_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seat count history of each delivered record, with validity periods."""
    return upkeep.store_plan_history(
        Warehouse.scratch(spark), read_table(spark, data_dir, "admission_lines")
    )


def _build_fact_table(spark: SparkSession, data_dir: str) -> FactTable:
    facts = FactTable(Warehouse.scratch(spark))
    facts.append(read_table(spark, data_dir, "admissions"), "initial")
    return facts
