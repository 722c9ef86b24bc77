"""Impute missing seats, tracks and major codes.

Each model holds one admission year out of training and predicts that year's records along with the incomplete ones,
so its accuracy can be evaluated directly from its output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    inline,
    isnull,
    lit,
    ln,
    min_by,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from seatwise.functions.text import cleaned, is_known, stem
from seatwise.models.effects import fit_additive
from seatwise.operators.joins import lookup_join
from seatwise.schemas import LIBERAL_ARTS, SCIENCE
from seatwise.scratch import materialize

HELD_OUT_YEAR = "2025"

# Voting weight of each feature type extracted from a major's name. The n-gram weight is split across the n-grams.
_WHOLE_NAME, _STEM, _NGRAMS = 1.0, 0.9, 0.1
_NGRAM_LENGTHS = (2, 3, 4)


def _clean_features(*names: str) -> list[Column]:
    return [cleaned(col(name)) for name in names]


def estimate_seats(plans: DataFrame, held_out_year: str = HELD_OUT_YEAR) -> DataFrame:
    """Return an `estimate` for records with missing or unparseable seats, and for held-out ones with positive seats.

    Seats are modelled on the log scale because university and province size have multiplicative effects.
    """
    has_seats = col("seats") > 0
    is_held_out = col("year").eqNullSafe(held_out_year)
    origin, major, name, school = _clean_features(
        "city", "major_code", "uniname", "school"
    )
    university = coalesce(name, school)
    levels = [[origin], [major], [university], [university, major, origin]]
    model = fit_additive(plans.filter(has_seats & ~is_held_out), ln("seats"), levels)
    columns = ["id", "uniname", "major_code", "city", "year", "seats"]
    scoring_df = plans.filter(isnull("seats") | (has_seats & is_held_out))
    return model.predict(scoring_df, columns).select(
        *columns, exp("prediction").alias("estimate")
    )


def predict_track(facts: DataFrame, held_out_year: str = HELD_OUT_YEAR) -> DataFrame:
    """Return `p_science` and the `predicted` track for records with a missing track and for held-out records.

    The track depends mostly on the major, so the model size scales only with the number of majors.
    """
    subject = col("subject")
    has_track = subject.isin(LIBERAL_ARTS, SCIENCE)
    is_held_out = col("year").eqNullSafe(held_out_year)
    levels = [
        _clean_features("sub_type"),
        _clean_features("major_code"),
        [stem(col("profess"))],
    ]
    model = fit_additive(
        facts.filter(has_track & ~is_held_out),
        (subject == SCIENCE).cast("double"),
        levels,
    )
    columns = ["id", "uniname", "major_code", "year", "subject"]
    score = col("prediction")
    return model.predict(
        facts.filter(~is_known(subject) | (has_track & is_held_out)), columns
    ).select(
        *columns,
        score.alias("p_science"),
        when(score >= 0.5, SCIENCE).when(score < 0.5, LIBERAL_ARTS).alias("predicted"),
    )


def suggest_major_codes(
    facts: DataFrame, held_out_year: str = HELD_OUT_YEAR
) -> DataFrame:
    """Return (profess, n_uncoded, suggested_code) for the major names in uncoded or held-out records.

    Each feature of a name votes for its most frequent code in the training data, weighted by confidence.
    """
    has_code = is_known(col("major_code"))
    training_code = when(
        has_code & ~col("year").eqNullSafe(held_out_year), col("major_code")
    )
    name_code_counts = materialize(
        facts.filter(is_known(col("profess")))
        .groupBy("profess", training_code.alias("code"))
        .agg(count("*").alias("n"), count_if(~has_code).alias("n_uncoded"))
    )
    top_code_by_feature = materialize(
        _explode_name_features(name_code_counts.filter(col("code").isNotNull()))
        .groupBy("clue", "code")
        .agg(F.sum("n").alias("n"))
        .groupBy("clue")
        .agg(_argmax("code", "n"), (F.max("n") / (F.sum("n") + 1)).alias("confidence"))
    )
    scoring_df = name_code_counts.filter(isnull("code")).select("profess", "n_uncoded")
    return (
        lookup_join(
            _explode_name_features(scoring_df), top_code_by_feature, "clue", "left"
        )
        .groupBy("profess", "n_uncoded", "code")
        .agg(
            coalesce(F.sum(col("weight") * col("confidence")), lit(0.0)).alias("votes")
        )
        .groupBy("profess", "n_uncoded")
        .agg(_argmax("code", "votes"))
        .withColumnRenamed("code", "suggested_code")
    )


def _argmax(name: str, score_col: str) -> Column:
    return min_by(name, struct(-col(score_col), name)).alias(name)


def _explode_name_features(names_df: DataFrame) -> DataFrame:
    """Explode each name into one (clue, weight) row per feature: full name, stem and the stem's character n-grams.

    A corrupted character affects only the few n-grams that contain it, regardless of the name's length.
    """

    def build_feature(
        feature_type: str, text: Column, weight: Column | float
    ) -> Column:
        return struct(
            xxhash64(lit(feature_type), text).alias("clue"), lit(weight).alias("weight")
        )

    def build_ngrams(length: int) -> Column:
        starts = sequence(lit(1), greatest(size("characters") - length + 1, lit(1)))
        weight = _NGRAMS / (len(_NGRAM_LENGTHS) * size("characters"))
        return transform(
            starts,
            lambda start: build_feature(
                "run", F.slice("characters", start, length), weight
            ),
        )

    base_features = array(
        build_feature("name", col("profess"), _WHOLE_NAME),
        build_feature("stem", col("stem"), _STEM),
    )
    return (
        names_df.withColumn("stem", stem(col("profess")))
        # Stems contain no spaces, so spaces are safe to use as boundary markers.
        .withColumn("characters", split(concat(lit(" "), "stem", lit(" ")), "")).select(
            *names_df.columns,
            inline(concat(base_features, *map(build_ngrams, _NGRAM_LENGTHS))),
        )
    )
