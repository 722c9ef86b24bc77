"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static configuration that cannot be changed after the session starts.
_STARTUP_CONFIG = {
    "spark.app.name": "seatwise",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression takes ten times as long as building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report build generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless overridden by the user.
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Keep hash aggregation for the per-major sketches. By default, Spark falls back to sorting at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Use RocksDB because streaming state can exceed the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Minimum row count that justifies the overhead of a separate task.
_MIN_ROWS_PER_TASK = 10_000


def build_session(
    overrides: Mapping[str, str] | None = None, lasting_catalog: bool = False
) -> SparkSession:
    """Get or create a SparkSession. `overrides` take precedence over the library's configuration.

    With `lasting_catalog`, tables are registered in the cluster's Hive metastore, falling back to an embedded
    metastore in the working directory. This is required to resume a job from an earlier process.
    """
    builder = (
        SparkSession.builder.enableHiveSupport()
        if lasting_catalog
        else SparkSession.builder
    )
    spark = builder.config(map=_STARTUP_CONFIG | dict(overrides or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the same SparkContext, catalog and configuration, then apply `overrides`."""
    new_session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | dict(overrides)).items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a session configuration value, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count for a known row count, for cases that adaptive query execution cannot handle."""
    return max(1, min(get_shuffle_partitions(spark), n_rows // _MIN_ROWS_PER_TASK))
