"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns. The first
stage drops null and empty texts, and the second drops duplicate rows. See each operator for how it handles nulls in
other columns, long texts and ties. A stage with no rows returns an empty DataFrame. Extra columns pass through
unchanged regardless of their names, except that the last stage overwrites `shard` and `slot`.
"""

from pyspark.sql import DataFrame, SparkSession

from seatwise.llm.decontamination import drop_contaminated
from seatwise.llm.mixing import mix_sources
from seatwise.llm.near_duplicates import drop_near_duplicates
from seatwise.llm.quality_rules import screen_documents
from seatwise.llm.queries import SHARD_DIMENSIONS, SHARDS, read_corpus
from seatwise.llm.sharding import assign_shards
from seatwise.scratch import materialize, release

# Fraction of the cleaned tokens to sample for training, without replacement. The largest sources are downsampled most.
BUDGET_SHARE = 0.8

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the certified thresholds."""
    return (
        screen_documents(
            _alias_passthrough_columns(docs), read_corpus(spark, sf_dir, "labels")
        )
        .filter("kept")
        .transform(_restore_input_columns, docs)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to fill the token budget, as evenly as possible across sources."""
    mixed = mix_sources(
        _alias_passthrough_columns(docs),
        budget_share=BUDGET_SHARE,
        target_entropy=1.0,
        most_epochs=1.0,
    )
    return mixed.transform(_restore_input_columns, docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to each document."""
    return assign_shards(docs, SHARD_DIMENSIONS, n_shards=SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _OPERATOR_INPUT_COLUMNS else f"own_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(_alias_passthrough_columns(docs).columns).toDF(*docs.columns)
