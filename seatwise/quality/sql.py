"""DuckDB reference queries for the expected output of each data quality check."""

from seatwise.functions.sql import (
    COLUMNS,
    HAS_MAJOR,
    IS_OFFER,
    IS_YEAR,
    PARSED_LINES,
    PLANS,
)
from seatwise.schemas import ADMISSION_COLUMNS, STUDENT

_CLEANED = {
    name: f"""nullif(nullif(trim("{name}", ' '), ''), 'None')"""
    for name in ADMISSION_COLUMNS
}
_CLEANED_COLUMNS = ", ".join(f'{expr} AS "{name}"' for name, expr in _CLEANED.items())
CLEAN_ADMISSIONS = f"SELECT DISTINCT {_CLEANED_COLUMNS} FROM admissions"

_NORMALIZE_NUMBER_SQL = """
CASE WHEN regexp_full_match({0}, '[0-9０-９]+{1}?')
     THEN translate(rtrim({0}, '{1}'), '０１２３４５６７８９', '0123456789') ELSE {0} END"""
_NORMALIZE_CODE_SQL = """
CASE WHEN regexp_full_match({0}, '[0-9]{{5,6}}[A-Za-z]*')
     THEN lpad(regexp_extract({0}, '[0-9]+'), 6, '0') || upper(ltrim({0}, '0123456789')) ELSE {0} END"""
_NORMALIZE_REGION_SQL = """
coalesce((SELECT max(p_name) FROM province_name WHERE {0} IN (p_name, p_name || '省')), {0})"""
_REPAIRED = {
    "plan": _NORMALIZE_NUMBER_SQL.format(_CLEANED["plan"], "人"),
    "year": _NORMALIZE_NUMBER_SQL.format(_CLEANED["year"], "年"),
    "stu_time": _NORMALIZE_NUMBER_SQL.format(_CLEANED["stu_time"], "年"),
    "major_code": _NORMALIZE_CODE_SQL.format(_CLEANED["major_code"]),
    "city": _NORMALIZE_REGION_SQL.format(_CLEANED["city"]),
}
_REPAIRED_COLUMNS = ", ".join(f'{expr} AS "{name}"' for name, expr in _REPAIRED.items())
REPAIR_ADMISSIONS = f"SELECT * REPLACE ({_REPAIRED_COLUMNS}) FROM admissions"

REPAIR_LOG = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, found, repaired, count(*) AS n_rows
FROM (SELECT "{name}" AS found, {expr} AS repaired FROM admissions)
WHERE found IS DISTINCT FROM repaired GROUP BY found, repaired"""
    for name, expr in _REPAIRED.items()
)

SEAT_READINGS = (
    f"""SELECT "plan", seats, count(*) AS n_rows FROM {PLANS} GROUP BY ALL"""
)

TYPED_LINES = f"""
SELECT line_id, city, major_code, typed_year AS "year", seats, uniname,
       (t."year" IS NOT NULL AND typed_year IS NULL) OR ("plan" IS NOT NULL AND seats IS NULL) AS unreadable
FROM (SELECT *, CASE WHEN {IS_YEAR} THEN "year"::INT END AS typed_year FROM {PARSED_LINES}) t"""

PROFILE_ADMISSIONS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) FILTER (v IS NULL) AS n_null, count(*) FILTER (v = '') AS n_empty,
       count(*) FILTER (v = 'None') AS n_none, count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS n_padded,
       count(DISTINCT v) AS n_distinct, max(length(v))::INT AS max_length,
       first(v ORDER BY n DESC, v) AS top_value, coalesce(max(n), 0) AS top_count
FROM (SELECT "{name}" AS v, count("{name}") OVER (PARTITION BY "{name}") AS n FROM admissions)"""
    for name in ADMISSION_COLUMNS
)

_CONFLICT_EXPRS = ", ".join(
    f"""CASE WHEN count(DISTINCT ["{name}"]) > 1 THEN '{name}' END"""
    for name in ADMISSION_COLUMNS
)
CONFLICTING_RECORD_IDS = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT [{COLUMNS}]) AS n_variants,
       concat_ws(',', {_CONFLICT_EXPRS}) AS differing_columns
FROM admissions WHERE id NOT IN ('', 'None') GROUP BY id HAVING n_variants > 1"""

UNUSUAL_SEAT_COUNTS = f"""
SELECT id, uniname, major_code, city, "year", seats, median(seats) OVER w AS median_seats
FROM {PLANS} WHERE {IS_OFFER} AND city IS NOT NULL
WINDOW w AS (PARTITION BY uniname, major_code, city)
QUALIFY count(*) OVER w >= 3 AND (seats >= 10 * median_seats OR seats * 10 <= median_seats)"""

_COVERAGE_PREDICATES = {
    "origin": "city IS NOT NULL",
    "province": "city IN (SELECT p_name FROM province_name)",
    "track": "subject IN ('文史', '理工')",
    "major": HAS_MAJOR,
    "university": "uniname IS NOT NULL",
}
RECONCILE_TOTALS = " UNION ALL ".join(
    f"""
SELECT '{breakdown}' AS breakdown,
       count(*) FILTER (covered) AS covered_rows, coalesce(sum(seats) FILTER (covered), 0) AS covered_seats,
       count(*) FILTER (NOT covered) AS missed_rows, coalesce(sum(seats) FILTER (NOT covered), 0) AS missed_seats
FROM (SELECT seats, coalesce({condition}, false) AS covered FROM {PLANS})"""
    for breakdown, condition in _COVERAGE_PREDICATES.items()
)

UNMATCHED_NAMES = " UNION ALL ".join(
    f"""
SELECT '{finding}' AS finding, a.{column} AS "name", count(*) AS n_rows FROM {table} a
WHERE a.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {other_table} b WHERE b.{other_column} = a.{column})
GROUP BY ALL"""
    for finding, table, column, other_table, other_column in [
        ("origin_not_listed", "admissions", "city", "province_name", "p_name"),
        ("province_without_plans", "province_name", "p_name", "admissions", "city"),
        (
            "university_not_registered",
            "admissions",
            "uniname",
            "universities",
            "uni_name",
        ),
        ("985_without_plans", "name_985", "uni_name", "admissions", "uniname"),
        ("211_without_plans", "name_211", "uni_name", "admissions", "uniname"),
    ]
)

MATCH_MISSPELT_UNIVERSITIES = """
WITH register AS (SELECT DISTINCT uni_name AS r FROM universities WHERE uni_name IS NOT NULL),
unregistered AS (
    SELECT uniname AS u, count(*) AS n_rows FROM admissions
    WHERE uniname NOT IN ('', 'None') AND uniname NOT IN (SELECT r FROM register) GROUP BY uniname),
r_cut AS (
    SELECT r, i, left(r, i - 1) || substr(r, i + 1) AS rest
    FROM (SELECT r, unnest(generate_series(1, length(r))) AS i FROM register)),
u_cut AS (
    SELECT u, i, left(u, i - 1) || substr(u, i + 1) AS rest
    FROM (SELECT u, unnest(generate_series(1, length(u))) AS i FROM unregistered)),
pairs AS (
    SELECT u, r FROM u_cut JOIN r_cut USING (i, rest)
    UNION SELECT u, r FROM u_cut JOIN register ON rest = r
    UNION SELECT u, r FROM unregistered JOIN r_cut ON rest = u)
SELECT u AS uniname, n_rows, count(r) AS n_candidates, CASE WHEN count(r) = 1 THEN min(r) END AS matched_name
FROM unregistered LEFT JOIN pairs USING (u) GROUP BY u, n_rows"""

UNIVERSITY_IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (SELECT DISTINCT uniname, "unicode" FROM ({CLEAN_ADMISSIONS}) WHERE uniname IS NOT NULL),
links AS (SELECT DISTINCT a.uniname AS here, b.uniname AS there FROM uses a JOIN uses b USING ("unicode")),
reach(uniname, reached) AS (
    SELECT uniname, uniname FROM uses
    UNION SELECT uniname, there FROM reach JOIN links ON reached = here)
SELECT uniname, min(reached) AS group_name, count(DISTINCT reached) AS n_names FROM reach GROUP BY uniname"""

_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in STUDENT.names
)
AUDIT_STUDENT_COPY = f"""
SELECT a.id, 'different' AS finding, concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS differing_columns,
       (a.updated_at = b.updated_at) IS TRUE AS unstamped
FROM student a JOIN student_later b ON a.id = b.id WHERE differing_columns <> ''
UNION ALL SELECT id, 'missing', NULL, false FROM student_later ANTI JOIN student USING (id)
UNION ALL SELECT id, 'surplus', NULL, false FROM student ANTI JOIN student_later USING (id)"""
