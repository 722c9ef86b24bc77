"""An interpretable quality classifier built from a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are fitted to text statistics of a bounded sample. Every path from a root becomes a rule, and
logistic regression with a lasso penalty selects a small subset. The model compiles into one column expression, so
a corpus is scored inside the JVM and without a shuffle.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    exp,
    length,
    lit,
    regexp_count,
    size,
    struct,
    when,
)

from seatwise.llm.columns import let, text_or_empty, with_struct_fields
from seatwise.llm.text_statistics import safe_divide, compute_statistics, split_words
from seatwise.llm.training import (
    get_consistent_labels,
    sample_at_most,
    hash_to_uniform,
    sigmoid,
)

_MIN_LEAF_SIZE = 2
_SHRINKAGE = 0.2
# Row and feature subsampling rates per tree, used to diversify the rules.
_ROW_SHARE, _FEATURE_SHARE = 0.7, 0.6

Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """`feature > limit` if `above`, and `feature <= limit` otherwise."""

    feature: str
    above: bool
    limit: float

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        """Evaluate the condition on feature arrays, or build a column expression for a feature struct."""
        return (
            features[self.feature] > self.limit
            if self.above
            else features[self.feature] <= self.limit
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of label 1 are `intercept` plus the weights of the rules whose conditions all hold."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, text: Column) -> Column:
        """Return a column expression for the probability of label 1."""

        def compute_log_odds(features: Column) -> Column:
            terms = (
                when(_evaluate_rule(rule, features), weight).otherwise(0.0)
                for rule, weight in self.weights.items()
            )
            return aggregate(
                array(lit(self.intercept), *terms),
                lit(0.0),
                lambda acc, term: acc + term,
            )

        return 1 / (1 + exp(-let(_extract_features(text), compute_log_odds)))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_documents: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Fit a 0/1 classifier on at most `most_documents` labelled documents. A higher `penalty` selects fewer rules.

    Null ids, null labels and ids with conflicting labels are ignored, and rows are deduplicated. With fewer than two
    classes, the ensemble has no rules and predicts the smoothed prior of label 1.
    """
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    matched_labels_df = get_consistent_labels(labels, id_col, label_col).join(
        texts_df.select("id").distinct(), "id", "left_semi"
    )
    sample = (
        texts_df.join(
            broadcast(sample_at_most(matched_labels_df, most_documents, "id")), "id"
        )
        .select("id", "label", _extract_features(col("text")).alias("features"))
        .distinct()
        .orderBy(hash_to_uniform("id", "features"))
        .limit(most_documents)
        .select("label", "features.*")
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    targets = features.pop("label").astype(float)
    prior_log_odds = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    if len(set(targets)) < 2:
        return RuleEnsemble(prior_log_odds, {})

    # Deduplicate rules that match the same rows, keeping the shortest.
    rules = sorted(
        _generate_boosted_rules(
            features, targets, prior_log_odds, n_trees, max_depth, seed
        ),
        key=len,
        reverse=True,
    )
    rules = list(
        {
            np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
            for rule in rules
        }.values()
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(targets), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ]
    )
    intercept, *weights = _fit_lasso_logistic(
        design_matrix, targets, penalty * np.sqrt([0, *map(len, rules)])
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, computed from the full text only.

    A null text is scored as an empty string, whose statistics are all 0. Duplicate rows get the same score, nulls in
    other columns have no effect, and empty input returns an empty result. Long texts are not truncated, and a value
    equal to a rule's threshold counts as below it. Input columns named like an output column are overwritten, and all
    others pass through.
    """
    return with_struct_fields(
        docs, struct(ensemble.probability(text_or_empty(text_col)).alias("score"))
    )


def _extract_features(text: Column) -> Column:
    def build_features(words: Column, stats: Column) -> Column:
        n_words = stats["n_words"]
        word_chars = stats["word_chars"]
        fields = {
            "words": n_words,
            "word_length": safe_divide(word_chars, n_words),
            "words_per_line": safe_divide(n_words, stats["n_lines"]),
            "symbols_per_word": safe_divide(stats["n_symbols"], n_words),
            "sentence_marks_per_word": safe_divide(
                regexp_count(text, lit("[.!?]")), n_words
            ),
            "finished_line_share": safe_divide(
                regexp_count(text, lit(r"[.!?](?=\n|\z)")), stats["n_lines"]
            ),
            "short_word_share": safe_divide(
                size(F.filter(words, lambda word: length(word) <= 3)), n_words
            ),
            "distinct_word_share": safe_divide(size(array_distinct(words)), n_words),
            "repeated_word_share": safe_divide(stats["n_repeat_words"], n_words),
            "repeated_line_share": safe_divide(stats["n_dup_lines"], stats["n_lines"]),
            "capital_share": safe_divide(
                regexp_count(text, lit(r"\p{Lu}")), word_chars
            ),
            "punctuation_share": safe_divide(
                regexp_count(text, lit(r"\p{Punct}")), word_chars
            ),
            "digit_share": safe_divide(regexp_count(text, lit("[0-9]")), word_chars),
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in fields.items())
        )

    return let(
        split_words(text),
        lambda words: let(
            compute_statistics(text, words), lambda stats: build_features(words, stats)
        ),
    )


def _evaluate_rule(rule: Rule, features: Features | Column) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _generate_boosted_rules(
    features: Features,
    targets: np.ndarray,
    prior_log_odds: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a rule."""
    rng = np.random.default_rng(seed)
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    log_odds = np.full(len(targets), prior_log_odds)
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        residuals = targets - probs
        hessians = probs * (1 - probs)
        sample_mask = rng.random(len(targets)) < _ROW_SHARE
        feature_names = rng.choice(
            list(features), round(_FEATURE_SHARE * len(features)), replace=False
        ).tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(targets), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            train_mask = node_mask & sample_mask
            sorted_rows = (
                {
                    name: sort_indices[name][train_mask[sort_indices[name]]]
                    for name in feature_names
                }
                if len(path) < max_depth
                else {}
            )
            split = _find_best_split(features, sorted_rows, residuals, hessians)
            if split is None:
                log_odds[node_mask] += (
                    _SHRINKAGE
                    * residuals[train_mask].sum()
                    / (hessians[train_mask].sum() + 1)
                )
                continue
            for condition in (
                Condition(split[0], above, split[1]) for above in (False, True)
            ):
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                yield (*path, condition)


def _find_best_split(
    features: Features,
    sorted_rows: dict[str, np.ndarray],
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, float] | None:
    """Return the feature and threshold (midway between adjacent values) that reduce the loss most, if any."""
    best_split, best_gain = None, 1e-6
    for name, rows in sorted_rows.items():
        values = features[name][rows]
        splits = np.flatnonzero(values[:-1] < values[1:])
        splits = splits[
            (splits >= _MIN_LEAF_SIZE - 1) & (splits < len(rows) - _MIN_LEAF_SIZE)
        ]
        if not len(splits):
            continue
        cum_resid = np.cumsum(residuals[rows])
        cum_hess = np.cumsum(hessians[rows])
        gains = cum_resid[splits] ** 2 / (cum_hess[splits] + 1) + (
            cum_resid[-1] - cum_resid[splits]
        ) ** 2 / (cum_hess[-1] - cum_hess[splits] + 1)
        gain = gains.max() - cum_resid[-1] ** 2 / (cum_hess[-1] + 1)
        split_index = splits[gains.argmax()]
        if gain > best_gain:
            best_split = (
                name,
                float(values[split_index] + values[split_index + 1]) / 2,
            )
            best_gain = gain
    return best_split


def _fit_lasso_logistic(
    design_matrix: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit by coordinate descent on quadratic loss approximations (Friedman et al., 2010), merging duplicate rows."""
    _, unique_indices, inverse = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    row_freqs = np.bincount(inverse) / len(targets)
    positive_freqs = np.bincount(inverse, targets) / len(targets)
    design_matrix = design_matrix[unique_indices].astype(float)

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            row_freqs @ np.logaddexp(0, log_odds)
            - positive_freqs @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (row_freqs * probs - positive_freqs)
        hessian = (
            design_matrix.T * (row_freqs * np.maximum(probs * (1 - probs), 1e-5))
        ) @ design_matrix
        new_weights = weights.copy()
        for j in np.tile(np.arange(len(weights)), 10):
            rho = hessian[j, j] * new_weights[j] - gradient[j]
            weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            if weight != new_weights[j]:
                gradient += (weight - new_weights[j]) * hessian[j]
                new_weights[j] = weight
        while (improvement := loss(weights) - loss(new_weights)) < -1e-12:
            new_weights = (weights + new_weights) / 2
        weights = new_weights
        if improvement < 1e-7:
            break
    return weights
