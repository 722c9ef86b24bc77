"""Equivalent DuckDB SQL queries for the reports."""

from seatwise.functions.sql import HAS_MAJOR, PLANS

SEATS_BY_ORIGIN = f"SELECT city, sum(seats) AS sum_plan FROM {PLANS} WHERE city IS NOT NULL GROUP BY city"

CANONICAL_MAJOR_NAMES = """
SELECT major_code AS m_code, profess AS m_name FROM admissions WHERE major_code IS NOT NULL AND profess IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY major_code ORDER BY profess) = 1"""

SEATS_BY_MAJOR = f"""
SELECT m_code, m_name, profess_cnt
FROM (SELECT major_code AS m_code, sum(seats) AS profess_cnt FROM {PLANS} WHERE major_code IS NOT NULL GROUP BY 1)
LEFT JOIN ({CANONICAL_MAJOR_NAMES}) USING (m_code)"""

TOP_MAJORS = f"{SEATS_BY_MAJOR} WHERE m_code <> 'None' ORDER BY profess_cnt DESC NULLS LAST, m_code LIMIT 10"
BOTTOM_MAJORS = f"{SEATS_BY_MAJOR} WHERE m_code <> 'None' ORDER BY profess_cnt NULLS FIRST, m_code LIMIT 10"

SEATS_BY_PROVINCE = f"SELECT p_name, sum_plan FROM province_name LEFT JOIN ({SEATS_BY_ORIGIN}) ON p_name = city"

SEATS_BY_UNIVERSITY = f"SELECT uniname, sum(seats) AS plan_sum FROM {PLANS} WHERE uniname IS NOT NULL GROUP BY uniname"
TOP_UNIVERSITIES = (
    f"{SEATS_BY_UNIVERSITY} ORDER BY plan_sum DESC NULLS LAST, uniname LIMIT 10"
)

LIBERAL_ARTS_SEATS = f"SELECT subject, sum(seats) AS la_sum FROM {PLANS} WHERE subject = '文史' GROUP BY subject"
SCIENCE_SEATS = f"SELECT subject, sum(seats) AS s_sum FROM {PLANS} WHERE subject = '理工' GROUP BY subject"

NATIONAL_TOTAL = f"SELECT sum(seats) AS number1 FROM {PLANS}"

_SHARES = f"""
SELECT uniname, plan_sum AS cohort_cnt, plan_sum / nullif(({NATIONAL_TOTAL}), 0) AS whole_ratio
FROM ({SEATS_BY_UNIVERSITY})"""
SHARE_985 = f"{_SHARES} WHERE uniname IN (SELECT uni_name FROM name_985)"
SHARE_211 = f"{_SHARES} WHERE uniname IN (SELECT uni_name FROM name_211)"

_UNIVERSITIES_PER_PROVINCE = (
    "SELECT city, count(DISTINCT uni_name) AS n_universities FROM {} GROUP BY city"
)
PROVINCE_985_COUNTS = _UNIVERSITIES_PER_PROVINCE.format("province_985")
PROVINCE_211_COUNTS = _UNIVERSITIES_PER_PROVINCE.format("province_211")
PROVINCE_FIRST_CLASS_COUNTS = _UNIVERSITIES_PER_PROVINCE.format("first_class")
UNIVERSITIES_BY_PROVINCE = _UNIVERSITIES_PER_PROVINCE.format("universities")

FIRST_CLASS_DISCIPLINES = """
SELECT DISTINCT uni_name, discipline FROM first_class
WHERE uni_name = '峤崧筠垣财贸大学' OR discipline = '星轨测绘科学'"""

CANDIDATES_BY_PROVINCE = """
SELECT city, sum(candidates)::BIGINT AS candidates FROM exam_candidates WHERE city IS NOT NULL GROUP BY city"""

ADMISSION_RATIO = f"""
SELECT city, candidates, sum_plan, sum_plan / nullif(candidates, 0) AS ratio
FROM ({CANDIDATES_BY_PROVINCE}) LEFT JOIN ({SEATS_BY_ORIGIN}) USING (city)"""

MAJOR_NAME_PAIRS = "SELECT major_code AS m_code, profess AS m_name FROM admissions"
COMPLETE_MAJOR_NAME_PAIRS = (
    f"{MAJOR_NAME_PAIRS} WHERE major_code IS NOT NULL AND profess IS NOT NULL"
)

SORTED_MAJOR_NAMES = f"""
SELECT row_number() OVER (ORDER BY m_code NULLS FIRST, m_name NULLS FIRST) AS row_no, * FROM ({MAJOR_NAME_PAIRS})"""

NUMBER_MAJOR_NAMES = f"""
SELECT *, row_number() OVER (PARTITION BY m_code ORDER BY m_name) AS rnk1 FROM ({COMPLETE_MAJOR_NAME_PAIRS})"""

RECORDS_OF_211 = """
SELECT id, uniname, city, major_code, "year", "plan" FROM admissions JOIN name_211 ON uniname = uni_name"""

_RECORDS = (
    """SELECT id, uniname, city, subject, major_code, "year", "plan" FROM admissions"""
)
RECORDS_WITH_ORIGIN = f"{_RECORDS} WHERE city IS NOT NULL"
RECORDS_WITH_MAJOR = f"{_RECORDS} WHERE {HAS_MAJOR}"
RECORDS_OF_TRACK = f"{_RECORDS} WHERE subject = '文史'"

MAJOR_SPELLINGS = f"""
SELECT *, row_number() OVER (PARTITION BY m_code ORDER BY m_name) AS spelling_no
FROM (SELECT DISTINCT * FROM ({COMPLETE_MAJOR_NAME_PAIRS}))"""

DISPLAY_NAME_SOURCES = """
SELECT major_code, profess, id, uniname FROM admissions WHERE major_code IS NOT NULL AND profess IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY major_code ORDER BY profess, id NULLS LAST, uniname NULLS LAST) = 1"""

SEATS_BY_REGISTERED_UNIVERSITY = f"""
SELECT uniname, plan_sum FROM (SELECT DISTINCT uni_name AS uniname FROM universities WHERE uni_name IS NOT NULL)
LEFT JOIN ({SEATS_BY_UNIVERSITY}) USING (uniname)"""

NATIONAL_SHARES = f"""
SELECT uniname, sum(seats) AS plan_sum, sum(seats) / nullif(({NATIONAL_TOTAL}), 0) AS whole_ratio
FROM {PLANS} GROUP BY uniname"""

ABOVE_AVERAGE_UNIVERSITIES = (
    f"SELECT * FROM ({SEATS_BY_UNIVERSITY}) QUALIFY plan_sum > avg(plan_sum) OVER ()"
)

NATIONAL_COVERAGE = f"SELECT count(*) AS n_rows, count(seats) AS n_figures, sum(seats) AS sum_plan FROM {PLANS}"

SEATS_PER_RECORD = f"""
SELECT uniname, count(seats) AS n_figures, coalesce(sum(seats), 0) AS plan_sum, avg(seats) AS seats_per_record
FROM {PLANS} WHERE uniname IS NOT NULL GROUP BY uniname"""

LARGEST_ORIGINS = f"{SEATS_BY_ORIGIN} ORDER BY sum_plan DESC NULLS LAST, city LIMIT 10"
SMALLEST_UNIVERSITIES = (
    f"{SEATS_BY_UNIVERSITY} ORDER BY plan_sum NULLS FIRST, uniname LIMIT 10"
)

ALL_REPORTS = f"""
SELECT 'seats_by_origin' AS report, city AS item, NULL::VARCHAR AS label, sum_plan AS seats, NULL::DOUBLE AS ratio
FROM ({SEATS_BY_ORIGIN})
UNION ALL SELECT 'canonical_major_names', m_code, m_name, NULL, NULL FROM ({CANONICAL_MAJOR_NAMES})
UNION ALL SELECT 'top_majors', m_code, m_name, profess_cnt, NULL FROM ({TOP_MAJORS})
UNION ALL SELECT 'bottom_majors', m_code, m_name, profess_cnt, NULL FROM ({BOTTOM_MAJORS})
UNION ALL SELECT 'seats_by_province', p_name, NULL, sum_plan, NULL FROM ({SEATS_BY_PROVINCE})
UNION ALL SELECT 'top_universities', uniname, NULL, plan_sum, NULL FROM ({TOP_UNIVERSITIES})
UNION ALL SELECT 'liberal_arts_seats', subject, NULL, la_sum, NULL FROM ({LIBERAL_ARTS_SEATS})
UNION ALL SELECT 'science_seats', subject, NULL, s_sum, NULL FROM ({SCIENCE_SEATS})
UNION ALL SELECT 'national_total', NULL, NULL, number1, NULL FROM ({NATIONAL_TOTAL})
UNION ALL SELECT 'share_985', uniname, NULL, cohort_cnt, whole_ratio FROM ({SHARE_985})
UNION ALL SELECT 'share_211', uniname, NULL, cohort_cnt, whole_ratio FROM ({SHARE_211})"""
