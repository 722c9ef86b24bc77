"""Run the corpus operators with production parameters on a directory with one `<name>.parquet` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from seatwise.llm.columns import assign_fold, text_or_empty
from seatwise.llm.decontamination import find_contamination
from seatwise.llm.language_id import identify_languages, train_network
from seatwise.llm.main_text import extract_main_text, train_labeller
from seatwise.llm.mixing import mix_sources
from seatwise.llm.near_duplicates import find_near_duplicates
from seatwise.llm.personal_data import find_personal_data
from seatwise.llm.quality_rules import apply_cutoffs, calibrate
from seatwise.llm.rule_ensemble import fit_ensemble, score_quality
from seatwise.llm.sharding import assign_shards, stored_size
from seatwise.llm.suffix_tree import fit_suffix_tree, score_texts
from seatwise.llm.text_statistics import with_statistics
from seatwise.scratch import materialize

SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# These PII types have a fixed syntax, so they are counted and hashed for audits.
_AUDITED_KINDS = ("email", "ip", "card", "phone")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 size-balanced shards and its text checksum (0 for a null text)."""
    metadata_cols = {
        "size": stored_size(),
        "text_crc32": crc32(text_or_empty("text").cast("binary")),
    }
    return assign_shards(
        read_corpus(spark, data_dir).withColumns(metadata_cols),
        SHARD_DIMENSIONS,
        n_shards=SHARDS,
    ).select(
        "doc_id",
        *metadata_cols,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language's certified cutoffs."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats_df = materialize(
        with_statistics(read_corpus(spark, data_dir)).select(
            "doc_id", "lang", "n_lines", *count_cols
        )
    )
    calibration = calibrate(stats_df, read_corpus(spark, data_dir, "labels"))
    return apply_cutoffs(stats_df, calibration).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out of training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = assign_fold("doc_id", 5) == 0
    network = train_network(docs.filter(~is_held_out))
    return identify_languages(docs, network).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good and predict 1 if >= 0.7. A quarter is held out of training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = assign_fold("doc_id", 4) == 2
    ensemble = fit_ensemble(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, ensemble).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def personal_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the audited types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _AUDITED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*_AUDITED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix that balances sources, with at most two epochs per source."""
    mixed_df = mix_sources(
        read_corpus(spark, data_dir),
        budget_share=1.0,
        target_entropy=0.9999,
        most_epochs=2.0,
    )
    return mixed_df.select(
        "doc_id", "source", "n_tokens", "epoch", "progress", "weight", "exponent"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and count and hash the matching items."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at similarity 0.85 and whether deduplication keeps it."""
    clusters_df = find_near_duplicates(read_corpus(spark, data_dir), similarity=0.85)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_corpus(spark, data_dir, "pages")
    articles_df = extract_main_text(pages_df, train_labeller(pages_df))
    return articles_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus language model. A seventh is held out of training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = assign_fold("doc_id", 7) == 2
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    train_tokens = lit(tree.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
