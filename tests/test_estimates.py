"""Tests for approximate queries and models, evaluated against exact results or held-out records."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import substring_index

from seatwise.analytics import queries as analytics
from seatwise.functions.sql import HAS_MAJOR, IS_OFFER, PLANS
from seatwise.models import clusters, gaps
from seatwise.models import queries as models
from tests.support import (
    assert_rows,
    get_sample_data_dir,
    facts,
    create_plans_df,
    run_sql,
    collect_tuples,
)

IS_TEST = "year = '2025'"
IS_TRAINING = "year IS DISTINCT FROM '2025'"
HAS_TRACK = "subject IN ('文史', '理工')"


def is_known_sql(column: str) -> str:
    return f"coalesce({column}, '') NOT IN ('', 'None')"


def run_sql_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


@pytest.fixture(params=["sf0.001", "sf0.01"])
def realistic_data(request) -> str:
    return get_sample_data_dir(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, any_data):
    query = f"SELECT major_code, list_sort(list(seats)) FROM {PLANS} WHERE {HAS_MAJOR} AND seats IS NOT NULL GROUP BY 1"
    sorted_seats = dict(collect_tuples(run_sql(query, any_data)))
    estimates = collect_tuples(analytics.approx_seat_quantiles(spark, any_data))
    assert sorted(row[:2] for row in estimates) == sorted(
        (code, len(values)) for code, values in sorted_seats.items()
    )
    for code, n, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert value in sorted_seats[code][max(min_rank - 1, 0) : max_rank]


def test_finds_all_frequent_names_with_bounded_count_error(spark, any_data):
    exact_counts = run_sql_to_pandas(
        "SELECT profess FROM admissions", any_data
    ).profess.value_counts()
    approx_counts = dict(
        collect_tuples(analytics.approx_frequent_major_names(spark, any_data))
    )
    assert (
        set(exact_counts.index[exact_counts >= 0.002 * exact_counts.sum()])
        <= approx_counts.keys()
        <= set(exact_counts.index[exact_counts >= 0.001 * exact_counts.sum()])
    )
    assert all(
        abs(count - exact_counts[name]) <= 0.001 * exact_counts.sum()
        for name, count in approx_counts.items()
    )


def test_peer_similarity_is_close_to_exact_nearest_neighbors(spark, any_data):
    offers_pdf = run_sql_to_pandas(
        f"SELECT uniname, major_code, seats FROM {PLANS} WHERE {IS_OFFER}", any_data
    )
    profiles = (
        offers_pdf.groupby(["uniname", "major_code"]).seats.sum().unstack(fill_value=0)
    )
    unit_vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    similarities = pd.DataFrame(
        np.dot(unit_vectors, unit_vectors.T) - 2 * np.eye(len(unit_vectors)),
        unit_vectors.index,
        unit_vectors.index,
    )
    peer_rows = collect_tuples(analytics.peer_universities(spark, any_data))
    assert sorted(row[:2] for row in peer_rows) == [
        (name, rank) for name in sorted(unit_vectors.index) for rank in range(1, 6)
    ]
    assert all(
        similarity == pytest.approx(similarities.at[name, peer])
        for name, _, peer, similarity in peer_rows
    )
    assert (
        sum(row[3] for row in peer_rows) >= 0.95 * np.sort(similarities)[:, -5:].sum()
    )


def test_seat_estimates_cover_exactly_the_unlabeled_and_held_out_records(
    spark, any_data
):
    result_df = models.estimate_missing_seats(spark, any_data)
    columns = "id, uniname, major_code, city, year, seats"
    expected = run_sql(
        f"SELECT {columns} FROM {PLANS} WHERE seats IS NULL OR (seats > 0 AND {IS_TEST})",
        any_data,
    )
    assert_rows(result_df.drop("estimate"), expected)
    assert all(
        0 < estimate < math.inf
        for (estimate,) in collect_tuples(result_df.select("estimate"))
    )


def test_seat_estimates_beat_median_baseline_on_held_out_year(spark, realistic_data):
    held_out_pdf = (
        models.estimate_missing_seats(spark, realistic_data)
        .where("seats > 0")
        .toArrow()
        .to_pandas()
    )
    median = run_sql_to_pandas(
        f"SELECT seats FROM {PLANS} WHERE seats > 0 AND {IS_TRAINING}", realistic_data
    ).seats.median()
    assert (
        np.log(held_out_pdf.estimate / held_out_pdf.seats).abs().mean()
        <= 0.8 * np.log(median / held_out_pdf.seats).abs().mean()
    )


def test_track_predictions_cover_exactly_the_unlabeled_and_held_out_records(
    spark, any_data
):
    result_df = models.predict_track(spark, any_data)
    expected_sql = f"""
        SELECT id, uniname, major_code, year, subject FROM admissions
        WHERE NOT {is_known_sql("subject")} OR ({HAS_TRACK} AND {IS_TEST})"""
    assert_rows(
        result_df.drop("p_science", "predicted"), run_sql(expected_sql, any_data)
    )
    for probability, track in collect_tuples(
        result_df.select("p_science", "predicted")
    ):
        assert 0 <= probability <= 1
        assert track == ("理工" if probability >= 0.5 else "文史")


def test_track_predictions_beat_majority_class_baseline_on_held_out_year(
    spark, realistic_data
):
    held_out_pdf = (
        models.predict_track(spark, realistic_data)
        .where(HAS_TRACK)
        .toArrow()
        .to_pandas()
    )
    train_pdf = run_sql_to_pandas(
        f"SELECT subject FROM admissions WHERE {HAS_TRACK} AND {IS_TRAINING}",
        realistic_data,
    )
    majority_class = train_pdf.subject.mode()[0]
    assert (held_out_pdf.predicted != held_out_pdf.subject).sum() <= 0.6 * (
        held_out_pdf.subject != majority_class
    ).sum()


def test_code_suggestions_cover_exactly_the_unlabeled_and_held_out_names(
    spark, any_data
):
    expected_sql = f"""
        SELECT profess, count(*) FILTER (NOT {is_known_sql("major_code")}) FROM admissions
        WHERE {is_known_sql("profess")} AND (NOT {is_known_sql("major_code")} OR {IS_TEST}) GROUP BY 1"""
    assert_rows(
        models.suggest_major_codes(spark, any_data).drop("suggested_code"),
        run_sql(expected_sql, any_data),
    )


def test_code_suggestions_meet_accuracy_targets_on_held_out_year_and_unseen_names(
    spark, realistic_data
):
    suggested_codes = dict(
        collect_tuples(
            models.suggest_major_codes(spark, realistic_data).drop("n_uncoded")
        )
    )
    labeled_pdf = run_sql_to_pandas(
        f"SELECT * FROM admissions WHERE {is_known_sql('profess')} AND {is_known_sql('major_code')}",
        realistic_data,
    )
    held_out_pdf = labeled_pdf[labeled_pdf.year == "2025"]
    train_pdf = labeled_pdf[labeled_pdf.year != "2025"]
    is_correct = held_out_pdf.profess.map(suggested_codes) == held_out_pdf.major_code
    assert is_correct.mean() >= 0.95
    assert is_correct[~held_out_pdf.profess.isin(train_pdf.profess)].mean() >= 0.3


def test_held_out_year_does_not_leak_into_training(spark):
    plans_df = create_plans_df(
        spark,
        "year plan subject major_code profess",
        [("2025", "5", "理工", "01", "法学")] * 3,
    )
    assert_rows(gaps.estimate_seats(plans_df).select("estimate"), [(None,)] * 3)
    assert_rows(
        gaps.predict_track(plans_df).select("p_science", "predicted"),
        [(None, None)] * 3,
    )
    assert_rows(gaps.suggest_major_codes(plans_df), [("法学", 0, None)])


def test_suggests_codes_for_corrupted_names_and_unseen_qualifiers(spark):
    # The name containing U+FFFD is synthetic, deliberately corrupted test data.
    rows = [
        ("01", "国际经济法"),
        ("02", "国际政治学"),
        (None, "国际�济法"),
        ("None", "国际政治学（新）"),
        ("", "无关"),
    ]
    assert_rows(
        gaps.suggest_major_codes(facts(spark, "major_code profess", rows)),
        [("国际�济法", 1, "01"), ("国际政治学（新）", 1, "02"), ("无关", 1, None)],
    )


def test_fuzzy_matching_is_consistent_across_name_lengths(spark):
    # Synthetic names, plus copies deliberately corrupted at two positions.
    name_by_code = {
        str(length): "".join(chr(0x4E00 + 3 * length + n) for n in range(length))
        for length in (8, 40, 3000)
    }
    code_by_corrupted_name = {
        f"{name[0]}?{name[2:-2]}?{name[-1]}": code
        for code, name in name_by_code.items()
    }
    rows = [*name_by_code.items(), *((None, name) for name in code_by_corrupted_name)]
    suggestions_df = gaps.suggest_major_codes(facts(spark, "major_code profess", rows))
    assert_rows(suggestions_df.drop("n_uncoded"), code_by_corrupted_name.items())


def validate_and_score_clusters(offers_pdf: pd.DataFrame, result_df) -> float:
    """Validate seat totals and centroid distances, and return the fraction of variance unexplained by the clusters."""
    seats = (
        offers_pdf.groupby(["uniname", "sub_type"]).seats.sum().unstack(fill_value=0)
    )
    result_pdf = result_df.toArrow().to_pandas().set_index("uniname").sort_index()
    assert list(result_pdf.index) == list(seats.index)
    assert set(result_pdf.cluster_no) <= set(range(8))
    profiles = seats.div(seats.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        profiles - profiles.groupby(result_pdf.cluster_no).transform("mean"), axis=1
    )
    assert list(result_pdf.plan_sum) == pytest.approx(list(seats.sum(axis=1)))
    assert list(result_pdf.distance) == pytest.approx(list(distances), abs=1e-7)
    return (distances**2).sum() / max(
        ((profiles - profiles.mean()) ** 2).to_numpy().sum(), 1e-12
    )


CATEGORY_OFFERS_SQL = f"SELECT uniname, sub_type, seats FROM {PLANS} WHERE seats > 0"


def test_clusters_explain_at_least_30_percent_of_variance(spark, realistic_data):
    result_df = models.cluster_universities(spark, realistic_data)
    assert (
        validate_and_score_clusters(
            run_sql_to_pandas(CATEGORY_OFFERS_SQL, realistic_data), result_df
        )
        <= 0.7
    )


def test_clustering_handles_messy_and_empty_tables(
    spark, messy_data, empty_data, as_if_large
):
    validate_and_score_clusters(
        run_sql_to_pandas(CATEGORY_OFFERS_SQL, messy_data),
        models.cluster_universities(spark, messy_data),
    )
    assert models.cluster_universities(spark, empty_data).count() == 0


@pytest.mark.parametrize("categories", ["a", "aab"])
def test_clustering_handles_fewer_profiles_than_clusters(spark, categories):
    offers_df = create_plans_df(
        spark,
        "uniname sub_type plan",
        [(str(n), category, "3") for n, category in enumerate(categories)],
    )
    assert (
        validate_and_score_clusters(
            offers_df.toArrow().to_pandas(), clusters.cluster_universities(offers_df)
        )
        == 0
    )


def test_profiles_differing_only_in_rare_categories_get_separate_clusters(spark):
    rows = [
        (f"broad{n}", f"common{category}", "1")
        for n in range(80)
        for category in range(70)
    ]
    offers_df = create_plans_df(
        spark,
        "uniname sub_type plan",
        rows + [(f"narrow{n}", f"rare{n}", "1") for n in range(7)],
    )
    result_df = clusters.cluster_universities(offers_df)
    assert validate_and_score_clusters(
        offers_df.toArrow().to_pandas(), result_df
    ) == pytest.approx(0)
    assert result_df.select("cluster_no").distinct().count() == 8


def test_identical_profiles_share_cluster_with_high_cardinality_categories(spark):
    offer_specs = itertools.product(range(20), (1, 2), (1, 9))
    rows = [
        (f"{n}x{scale}", f"c{n * 7 + step}", str(scale * step))
        for n, scale, step in offer_specs
    ]
    rows += [("broad", f"c{n}", "1") for n in range(3000)]
    offers_df = create_plans_df(spark, "uniname sub_type plan", rows)
    result_df = clusters.cluster_universities(offers_df)
    validate_and_score_clusters(offers_df.toArrow().to_pandas(), result_df)
    assert (
        result_df.select(substring_index("uniname", "x", 1), "cluster_no")
        .distinct()
        .count()
        == 21
    )
