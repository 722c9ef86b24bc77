"""An additive model of categorical effects, fitted and applied with aggregations and joins.

A prediction is the global mean plus one effect per level, where a level is a combination of columns such as
(university, major). Levels are fitted sequentially, coarse to fine, each on the residuals of the previous ones. An
effect is the mean residual of its group, shrunk towards zero for small groups, so an unseen value falls back to the
coarser levels. Effects are stored as DataFrames because they grow with the number of universities.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, xxhash64

from seatwise.operators.joins import fits_broadcast, lookup_joins
from seatwise.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model holding the target's mean and range, plus a join key and an effects table for each level.

    `mean`, `lowest` and `highest` are None if the training set is empty.
    """

    mean: float | None
    lowest: float | None
    highest: float | None
    keys: dict[str, Column]
    effects: dict[str, DataFrame]

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and a `prediction` for every row, clipped to the target range seen in training."""
        df = _init_prediction(
            self.mean, df.withColumns(self.keys).select(*keep_cols, *self.keys)
        )
        clipped = greatest(least("prediction", lit(self.highest)), lit(self.lowest))
        return _add_effects(df, self.effects).select(
            *keep_cols, clipped.alias("prediction")
        )


def fit_additive(
    df: DataFrame,
    target: Column,
    levels: Sequence[Sequence[Column]],
    smoothing: float = 3.0,
) -> AdditiveModel:
    """Fit an additive model of `target` on string features in a single scan of `df`.

    `smoothing` is the pseudo-count of zero residuals used to shrink each effect.
    """
    keys = {
        f"_level_{index}": xxhash64(*(coalesce(feature, lit("")) for feature in level))
        for index, level in enumerate(levels)
    }
    aggs = [
        count("*").alias("n"),
        F.sum("y").alias("total"),
        F.min("y").alias("low"),
        F.max("y").alias("high"),
    ]
    group_stats, target_stats = materialize_and_measure(
        df.withColumns({**keys, "y": target}).groupBy(*keys).agg(*aggs),
        mean=F.sum("total") / F.sum("n"),
        lowest=F.min("low"),
        highest=F.max("high"),
    )
    group_stats = _init_prediction(
        target_stats["mean"], group_stats.drop("low", "high")
    )
    effect = F.sum(col("total") - col("n") * col("prediction")) / (
        F.sum("n") + smoothing
    )
    effects: dict[str, DataFrame] = {}
    for prev_key, key in zip([None, *keys], keys):
        if prev_key:
            group_stats = _add_effects(group_stats, {prev_key: effects[prev_key]})
            # A broadcast join is cheap to recompute for later levels, so only materialize after a shuffle join.
            if not fits_broadcast(effects[prev_key]):
                group_stats = materialize(group_stats)
        effects[key] = materialize(
            group_stats.groupBy(key).agg(effect.alias(f"{key}_effect"))
        )
    return AdditiveModel(**target_stats, keys=keys, effects=effects)


def _init_prediction(mean: float | None, df: DataFrame) -> DataFrame:
    return df.withColumn("prediction", lit(mean).cast("double"))


def _add_effects(df: DataFrame, effects: Mapping[str, DataFrame]) -> DataFrame:
    effect_cols = [f"{key}_effect" for key in effects]
    df = lookup_joins(df, [(lookup, key) for key, lookup in effects.items()], "left")
    prediction = sum(
        (coalesce(name, lit(0)) for name in effect_cols), start=col("prediction")
    )
    return df.withColumn("prediction", prediction).drop(*effects, *effect_cols)
