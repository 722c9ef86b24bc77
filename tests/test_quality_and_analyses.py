"""Tests for data quality checks, repairs and analytics on small inputs with hand-computed or brute-force results."""

import itertools

from seatwise.analytics import majors, students, universities
from seatwise.quality import copies, names
from tests.support import (
    assert_rows,
    timestamp_for_day,
    facts,
    create_df,
    create_plans_df,
)


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_fuzzy_name_matching_agrees_with_brute_force_on_all_short_words(spark):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("a \U00020000", repeat=length)
    ]
    reference_names = words[:121:4]
    expected = []
    for word in set(words) - set(reference_names):
        candidates = [name for name in reference_names if is_one_edit_apart(word, name)]
        expected.append(
            (word, 1, len(candidates), candidates[0] if len(candidates) == 1 else None)
        )
    reference_df = create_df(
        spark, zip([*reference_names, *reference_names, None]), "uni_name string"
    )
    matches_df = names.match_misspelt(
        facts(spark, "uniname", zip([*words, "长" * 100_000])), reference_df
    )
    assert_rows(matches_df, [*expected, ("长" * 100_000, 1, 0, None)])


def test_growth_ratio_is_null_when_previous_year_is_missing(spark):
    plans_df = create_plans_df(
        spark,
        "uniname year plan",
        [("A", "2020", "4"), ("A", "2021", "6"), ("A", "2023", "9")],
    )
    changes_df = universities.compute_yearly_change(plans_df).select(
        "year", "growth_ratio"
    )
    assert_rows(changes_df, [(2020, None), (2021, 1.5), (2023, None)])


def test_major_seat_growth_is_decomposed_only_for_consecutive_years(spark):
    seats_by_year = {
        "2020": {"A": 5, "B": 7, "C": 9},
        "2021": {"B": 10, "C": 8, "D": 2},
        "2023": {"A": 1},
    }
    rows = [
        ("01", year, name, str(seats))
        for year, seats_by_university in seats_by_year.items()
        for name, seats in seats_by_university.items()
    ]
    assert_rows(
        majors.decompose_seat_growth(
            create_plans_df(
                spark, "major_code year uniname plan", [*rows, ("02", "2020", "A", "4")]
            )
        ),
        [("01", 2021, 2.0, 5.0, 3.0, 1.0), ("02", 2021, 0.0, 4.0, 0.0, 0.0)],
    )


SCORES_SCHEMA = "city string, exam_year int, subject string, score double"


def test_each_distinct_score_has_its_own_rank(spark):
    scores = [
        ("甲", 2025, "理工", score)
        for score in (880.0, 800.0, 600.5, 600.0, 600.0, None, float("nan"))
    ]
    accounts_df = create_df(spark, [*scores, ("乙", 2025, "理工", 1.0)], SCORES_SCHEMA)
    expected = [
        (880.0, 1, 1, 0.2),
        (800.0, 1, 2, 0.4),
        (600.5, 1, 3, 0.6),
        (600.0, 2, 5, 1.0),
        (1.0, 1, 1, 1.0),
    ]
    assert_rows(
        students.compute_score_ranks(accounts_df).drop("city", "year", "subject"),
        expected,
    )
    in_range_df = students.compute_score_ranks(accounts_df, valid=(2, 750))
    assert_rows(in_range_df.select("score", "n_at_or_above"), [(600.5, 1), (600.0, 3)])


def test_cutoff_is_score_at_which_seats_are_filled(spark):
    seats_by_city = {"quarter": 25, "third": 33, "plenty": 150, "unsampled": 10}
    scores = [
        (city, 2025, "理工", score)
        for city in list(seats_by_city)[:3]
        for score in (880.0, 600.5, 600.0, 300.0)
    ]
    candidates = [(city, "2025", "理工", 100) for city in seats_by_city]
    cutoffs_df = students.compute_cutoff_scores(
        create_df(spark, scores, SCORES_SCHEMA),
        create_plans_df(
            spark,
            "city year subject plan",
            [(city, "2025", "理工", str(n)) for city, n in seats_by_city.items()],
        ),
        create_df(
            spark,
            candidates,
            "city string, year string, subject string, candidates long",
        ),
    )
    expected = [
        ("quarter", 4, 880.0),
        ("third", 4, 600.5),
        ("plenty", 4, 300.0),
        ("unsampled", 0, None),
    ]
    assert_rows(cutoffs_df.select("city", "n_scores", "cutoff"), expected)


def test_audit_detects_updates_with_unchanged_timestamp(spark):
    schema = "id long, name string, score double, changed timestamp"
    nan = float("nan")
    replica_rows = [
        (1, "a", nan, None),
        (2, "", 1.0, timestamp_for_day(0)),
        (3, "c", 1.0, None),
        (4, "d", 1.0, timestamp_for_day(0)),
        (5, *[None] * 3),
    ]
    source_rows = [
        replica_rows[0],
        (2, None, 2.0, timestamp_for_day(0)),
        (3, "c ", 1.0, None),
        (4, "d", 1.0, timestamp_for_day(1)),
        (6, *[None] * 3),
    ]
    assert_rows(
        copies.audit_copy(
            create_df(spark, replica_rows, schema),
            create_df(spark, source_rows, schema),
            "id",
            "changed",
        ),
        [
            (2, "different", "name,score", True),
            (3, "different", "name", False),
            (4, "different", "changed", False),
            (5, "surplus", None, False),
            (6, "missing", None, False),
        ],
    )
