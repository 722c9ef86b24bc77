"""Quality filters with cutoffs calibrated to guarantee a bound on the false rejection rate.

The method is "Learn then Test" (Angelopoulos et al., 2021). A quarter of the labelled documents is used to propose a
sequence of cumulative cutoffs, each rejecting additional documents. The rest is the holdout. Each stratum accepts
cutoffs while the exact binomial upper bound on its false rejection rate stays within the limit. Fixed-sequence testing
and a Bonferroni correction across strata make the guarantee hold for all strata simultaneously.

Documents are processed with built-in functions only. The driver collects one histogram per rule and one row per stratum.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log2,
    struct,
    try_element_at,
    when,
)

from seatwise.llm.columns import nested_literal, text_or_empty
from seatwise.llm.text_statistics import safe_divide, with_statistics
from seatwise.llm.training import get_consistent_labels, hash_to_uniform
from seatwise.operators.sieve import BloomFilter
from seatwise.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_PROPOSAL_SHARE = 0.25
# How many bad documents a cutoff must reject per false rejection. Conservative cutoffs are proposed first.
_FALSE_REJECTION_COSTS = (64, 16, 4, 1)
# Minimum gain per cutoff, as a fraction of the bad documents. This limits the sequence to 50 cutoffs.
_MIN_GAIN = 0.02
# Candidate cutoffs lie between the bins of a log-scale histogram.
_BINS_PER_DOUBLING = 16
_MIN_BIN_VALUE = 2.0**-10


@dataclass(frozen=True)
class Cutoff:
    """Rejects documents whose value for `rule` is above `limit`."""

    rule: str
    limit: float


@dataclass(frozen=True)
class Certificate:
    """The first `rungs` cutoffs reject `rejected` of `good` holdout documents; `bound` is the rate's upper bound."""

    rungs: int
    good: int
    rejected: int
    bound: float


@dataclass(frozen=True)
class Calibration:
    """The ordered cutoffs and how many apply to each stratum. Unlisted strata share the `pooled` certificate."""

    ladder: list[Cutoff]
    stratum_col: str
    strata: dict[str, Certificate]
    pooled: Certificate


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Add the text statistics, `base_failed`, `kept` and `rejected_by`. `options` are passed to `calibrate`.

    Null or empty texts fail the base rules, and long texts are not truncated. Duplicate rows get the same result, and
    a value equal to a cutoff passes. A document with a null id is evaluated but cannot be labelled; one with a null
    stratum belongs to the pooled stratum. Without enough labels only the base rules apply. Empty input returns an
    empty result. Input columns named like an output column are overwritten, and all others pass through.
    """
    label_filter = BloomFilter(labels.select(text_or_empty(id_col)))
    labelled_df = with_statistics(
        label_filter.possible(docs, text_or_empty(id_col)), text_col
    )
    return apply_cutoffs(
        with_statistics(docs, text_col),
        calibrate(labelled_df, labels, id_col=id_col, **options),
    )


def calibrate(
    stats_df: DataFrame,
    labels: DataFrame,
    *,
    false_rejection: float = 0.05,
    error_probability: float = 0.05,
    most_strata: int = 1000,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> Calibration:
    """Calibrate cutoffs on all labelled documents in `stats_df`, the output of `with_statistics`. Label 1 is good.

    If the labelled documents are a random sample, then with confidence 1 - `error_probability` no stratum rejects more
    than a `false_rejection` fraction of the good documents that pass the base rules. Strata with too few labels to
    certify any cutoff, and those beyond the `most_strata` largest, are pooled.
    """
    if not (0 < false_rejection < 1 and 0 < error_probability < 1):
        raise ValueError(
            "false_rejection and error_probability must lie between 0 and 1"
        )
    metrics_df = stats_df.filter(~_fails_base_rules()).select(
        col(id_col).alias("id"),
        col(stratum_col).cast("string").alias("stratum"),
        _rule_values().alias("values"),
    )
    labelled_df = materialize(
        metrics_df.join(
            get_consistent_labels(labels, id_col, label_col), "id"
        ).distinct()
    )
    in_proposal_split = hash_to_uniform("id") < _PROPOSAL_SHARE
    cutoffs = _propose_cutoffs(labelled_df.filter(in_proposal_split))

    holdout_df = labelled_df.filter(~in_proposal_split & (col("label") == 1))
    holdout_df = holdout_df.select(
        "stratum", _first_failed_cutoff(col("values"), cutoffs).alias("rung")
    )
    counts_expr = array(
        count("*"), *(count_if(col("rung") <= i) for i in range(len(cutoffs)))
    ).alias("tally")
    counts_df = (
        holdout_df.filter(col("stratum").isNotNull())
        .groupBy("stratum")
        .agg(counts_expr)
    )
    stratum_counts = {}
    for stratum, counts in (
        counts_df.orderBy(col("tally")[0].desc(), "stratum")
        .limit(most_strata)
        .collect()
    ):
        if (
            clopper_pearson_upper_bound(
                0, counts[0], error_probability / (len(stratum_counts) + 2)
            )
            > false_rejection
        ):
            break
        stratum_counts[stratum] = counts
    pooled_counts = [
        total - sum(parts)
        for total, *parts in zip(
            holdout_df.agg(counts_expr).first()["tally"], *stratum_counts.values()
        )
    ]

    alpha = error_probability / (len(stratum_counts) + 1)
    strata = {
        stratum: _certify(counts, false_rejection, alpha)
        for stratum, counts in stratum_counts.items()
    }
    return Calibration(
        cutoffs, stratum_col, strata, _certify(pooled_counts, false_rejection, alpha)
    )


def apply_cutoffs(stats_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Add `base_failed` (too short or too repetitive), `kept`, and `rejected_by`: `base`, a rule's name or null."""
    n_cutoffs_by_stratum = nested_literal(
        {name: cert.rungs for name, cert in calibration.strata.items()},
        "map<string,int>",
    )
    stratum = col(calibration.stratum_col).cast("string")
    n_cutoffs = coalesce(
        try_element_at(n_cutoffs_by_stratum, stratum), lit(calibration.pooled.rungs)
    )
    failed_index = _first_failed_cutoff(_rule_values(), calibration.ladder)
    rule = get(
        nested_literal([cutoff.rule for cutoff in calibration.ladder], "array<string>"),
        failed_index,
    )
    reason = when(_fails_base_rules(), "base").when(failed_index < n_cutoffs, rule)
    return stats_df.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": reason.isNull(),
            "rejected_by": reason,
        }
    )


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound: the rate at which P(X <= `events`) equals `alpha`."""
    low = events / trials if trials else 1.0
    high = 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _binomial_tail(events, trials, mid) > alpha else (low, mid)
        )
    return high


def _binomial_tail(events: int, trials: int, rate: float) -> float:
    """Return P(X <= `events`). Assumes `rate` exceeds the observed rate, so the terms decrease towards zero."""
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    term = total = math.exp(
        log_binom_coeff
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )
    while events and term > total * 1e-17:
        term *= events * (1 - rate) / ((trials - events + 1) * rate)
        total += term
        events -= 1
    return total


def _certify(
    counts: Sequence[int], false_rejection: float, alpha: float
) -> Certificate:
    n_good, *rejection_counts = counts
    certificate = Certificate(rungs=0, good=n_good, rejected=0, bound=0.0)
    for n_cutoffs, n_rejected in enumerate(rejection_counts, start=1):
        upper_bound = clopper_pearson_upper_bound(n_rejected, n_good, alpha)
        if upper_bound > false_rejection:
            break
        certificate = Certificate(n_cutoffs, n_good, n_rejected, upper_bound)
    return certificate


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _rule_values() -> Column:
    """Return a struct with the metric for each rule. Higher is worse."""
    n_words = col("n_words")
    word_chars = col("word_chars")
    return struct(
        safe_divide(col("n_symbols"), n_words).alias("symbols"),
        safe_divide(word_chars, n_words).alias("long_words"),
        safe_divide(n_words, word_chars).alias("short_words"),
        safe_divide(col("n_dup_lines"), col("n_lines")).alias("repeated_lines"),
        safe_divide(col("n_repeat_words"), n_words).alias("repeated_words"),
    )


def _first_failed_cutoff(metrics: Column, cutoffs: Sequence[Cutoff]) -> Column:
    failures = (
        when(metrics[cutoff.rule] > cutoff.limit, i) for i, cutoff in enumerate(cutoffs)
    )
    return coalesce(*failures, lit(None).cast("int"))


def _propose_cutoffs(labelled_df: DataFrame) -> list[Cutoff]:
    """Greedily add the cutoff with the highest gain on the documents that pass all earlier cutoffs."""
    cutoffs: list[Cutoff] = []
    min_gain = max(1.0, _MIN_GAIN * labelled_df.filter(col("label") == 0).count())
    while True:
        candidates = list(
            _generate_candidate_cutoffs(
                labelled_df.filter(
                    _first_failed_cutoff(col("values"), cutoffs).isNull()
                )
            )
        )
        for cost in _FALSE_REJECTION_COSTS:
            gains = {
                cutoff: n_bad - cost * n_good for cutoff, n_bad, n_good in candidates
            }
            if max(gains.values(), default=0) >= min_gain:
                cutoffs.append(max(gains, key=gains.get))
                break
        else:
            return cutoffs


def _generate_candidate_cutoffs(
    labelled_df: DataFrame,
) -> Iterator[tuple[Cutoff, int, int]]:
    """Yield a cutoff midway between adjacent non-empty bins, with the counts of bad and good documents above it."""
    rules = labelled_df.schema["values"].dataType.names
    clamped_value = greatest(col("value"), lit(_MIN_BIN_VALUE))
    histogram = (
        labelled_df.select("label", "values.*")
        .unpivot("label", rules, "rule", "value")
        .groupBy("rule", ceil(log2(clamped_value) * _BINS_PER_DOUBLING).alias("bin"))
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            count_if(col("label") == 0).alias("bad"),
            count_if(col("label") == 1).alias("good"),
        )
        .collect()
    )
    for rule in rules:
        bins: list[Row] = sorted(
            (row for row in histogram if row.rule == rule), key=lambda row: -row.bin
        )
        n_bad = n_good = 0
        for upper_bin, lower_bin in zip(bins, bins[1:]):
            n_bad = n_bad + upper_bin.bad
            n_good = n_good + upper_bin.good
            yield Cutoff(
                rule, (upper_bin.lowest + lower_bin.highest) / 2
            ), n_bad, n_good
