"""Temperature mixing: draw a token budget from the sources, each weighted by its token share to some power.

Exponent 1 keeps the natural shares and 0 weights all sources alike. Each source is hashed into small blocks. For every
pass over a source its blocks, and the documents within them, are permuted anew and read until the source's quota is
spent. No step gathers more than a block in one task, and documents are touched by built-in functions only.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from seatwise.llm.columns import temp_column_name, text_or_empty
from seatwise.llm.text_statistics import WORD_PATTERN
from seatwise.operators.joins import lookup_join
from seatwise.operators.ordering import running_totals
from seatwise.scratch import materialize


def mix_sources(
    docs: DataFrame,
    *,
    budget_share: float = 1.0,
    target_entropy: float = 0.99,
    most_epochs: float = 2.0,
    block_tokens: int = 16_384,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each time a document is drawn, until `budget_share` times the corpus's tokens (words) are spent.

    `target_entropy` and `most_epochs` set the exponent, see `choose_exponent`. Each source meets its quota to within
    half a document. The added columns are `n_tokens`, the source's `weight`, the `exponent`, the `epoch` (from 0) and
    `progress` (0 to 1). Read in order of `progress`, every stretch of the result has the target weights.

    Null sources form one source. Null and empty texts have no tokens and are never drawn; long texts are never cut.
    Repeated rows and rows with a null id are documents like any others. An empty table gives an empty result. Sources
    of equal size get equal weights. An input column with the name of a result is replaced, and all others pass through.
    """
    if not 0 < budget_share <= most_epochs or not 0 <= target_entropy <= 1:
        raise ValueError(
            "budget_share must be positive and at most most_epochs, and target_entropy from 0 to 1"
        )
    described = docs.select(
        struct("*").alias("row"),
        struct(col(source_col).cast("string").alias("name")).alias("source"),
        xxhash64(lit(seed), id_col, text_or_empty(text_col)).alias("lot"),
        regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
        .cast("long")
        .alias("n_tokens"),
        text_or_empty(text_col).rlike(WORD_PATTERN).alias("has_words"),
    ).filter("has_words")
    sizes = materialize(described.select("source", "lot", "n_tokens"))
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    )

    # T tokens make fewer than sqrt(2T) different totals, however many sources there are.
    totals = dict(sources.groupBy("tokens").count().collect())
    exponent = choose_exponent(totals, budget_share, target_entropy, most_epochs)
    budget = budget_share * sum(tokens * count for tokens, count in totals.items())
    weight = F.pow("tokens", exponent) / (_total_weight(totals, exponent) or 1.0)
    sources = sources.withColumns(
        {
            "weight": weight,
            "quota": least(
                F.round(weight * budget).cast("long"),
                floor(col("tokens") * most_epochs),
            ),
            "n_blocks": ceil(col("tokens") / block_tokens),
        }
    )
    drawn = _sample_within_quota(
        _assign_blocks(described, sources),
        _build_block_schedule(_assign_blocks(sizes, sources), seed),
    )

    found = temp_column_name("found")
    results = ["n_tokens", "weight", "exponent", "epoch", "progress"]
    drawn = drawn.withColumn("exponent", lit(exponent)).select(
        "row.*", struct(*results).alias(found)
    )
    return drawn.withColumns({name: col(found)[name] for name in results}).drop(found)


def choose_exponent(
    totals: Mapping[int, int],
    budget_share: float,
    target_entropy: float,
    most_epochs: float,
) -> float:
    """The exponent from 0 to 1, for sources given as {tokens in a source: number of such sources}.

    It is lowered from 1 until the weights reach `target_entropy`, as a share of the entropy of equal weights, but
    never so far that a source would be read more than `most_epochs` times.
    """
    n_sources = sum(totals.values())
    if len(totals) < 2:
        return 1.0
    budget = budget_share * _total_weight(totals, 1.0)
    smallest = min(totals)

    def too_uneven(exponent: float) -> bool:
        mass = _total_weight(totals, exponent)
        weights = ((tokens**exponent / mass, count) for tokens, count in totals.items())
        entropy = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return entropy < target_entropy * math.log(n_sources)

    def repeats_little(exponent: float) -> bool:
        return (
            budget * smallest**exponent / _total_weight(totals, exponent)
            <= most_epochs * smallest
        )

    return max(_bisect_exponent(too_uneven), _bisect_exponent(repeats_little))


def _total_weight(totals: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * tokens**exponent for tokens, count in totals.items())


def _bisect_exponent(holds: Callable[[float], bool]) -> float:
    """Bisect for the exponent from which a condition holds; 1 if it never does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def _assign_blocks(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup_join(rows, sources, "source").withColumn(
        "block", pmod("lot", "n_blocks")
    )


def _build_block_schedule(sizes: DataFrame, seed: int) -> DataFrame:
    """(source, block, epoch, offset) for each reading of a block; `offset` counts the source's tokens before it."""
    blocks = sizes.groupBy("source", "tokens", "quota", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    readings = blocks.filter(col("quota") > 0).withColumn(
        "epoch", explode(sequence(lit(0), expr("int((quota - 1) div tokens)")))
    )
    readings = readings.withColumn(
        "turn", xxhash64(lit(seed), "source", "epoch", "block")
    )
    readings, _ = running_totals(
        readings, ["source", "epoch", "turn", "block"], through=col("size")
    )
    readings = materialize(readings.withColumn("before", col("through") - col("size")))
    starts = readings.groupBy("source").agg(F.min("before").alias("start"))
    return (
        lookup_join(readings, starts, "source")
        .withColumn("offset", col("before") - col("start"))
        .filter(col("offset") < col("quota"))
        .select("source", "block", "epoch", "offset")
    )


def _sample_within_quota(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Keep each reading of a document whose middle lies within its source's quota."""
    so_far = (
        Window.partitionBy("source", "block", "epoch")
        .orderBy(xxhash64("lot", "epoch"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = col("offset") + F.sum("n_tokens").over(so_far) - col("n_tokens") / 2
    readings = rows.join(schedule, ["source", "block"]).withColumn(
        "progress", middle / col("quota")
    )
    return readings.filter(col("progress") < 1)
