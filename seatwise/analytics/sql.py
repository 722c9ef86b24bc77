"""DuckDB reference SQL that defines the expected result of each exact analytics query."""

from seatwise.functions.sql import HAS_MAJOR, IS_OFFER, IS_YEAR, PLANS
from seatwise.reports.sql import (
    CANDIDATES_BY_PROVINCE,
    CANONICAL_MAJOR_NAMES,
    SEATS_BY_UNIVERSITY,
)

SEATS_CUBE = f"""
SELECT grouping(city, subject, batch, "year")::INT AS rolled_up, city, subject, batch, "year",
       count(*) AS n_rows, sum(seats) AS sum_plan
FROM {PLANS} GROUP BY CUBE (city, subject, batch, "year") HAVING count(*) > 0"""

TRACK_SPLIT_BY_PROVINCE = f"""
SELECT city, "year"::INT AS "year",
       sum(seats) FILTER (subject = '文史') AS la_sum, sum(seats) FILTER (subject = '理工') AS s_sum,
       sum(seats) FILTER (subject IS NULL OR subject NOT IN ('文史', '理工')) AS other_sum,
       s_sum / nullif(sum(seats), 0) AS science_share
FROM {PLANS} WHERE city IS NOT NULL AND {IS_YEAR} GROUP BY 1, 2"""

TOP_MAJORS_PER_PROVINCE = f"""
SELECT city, (row_number() OVER (PARTITION BY city ORDER BY profess_cnt DESC NULLS LAST, m_code))::INT AS place,
       m_code, m_name, profess_cnt
FROM (SELECT city, major_code AS m_code, sum(seats) AS profess_cnt
      FROM {PLANS} WHERE city IS NOT NULL AND {HAS_MAJOR} GROUP BY ALL)
LEFT JOIN ({CANONICAL_MAJOR_NAMES}) USING (m_code)
QUALIFY place <= 10"""

COHORT_ACCESS_BY_PROVINCE = " UNION ALL ".join(
    f"""
SELECT city, '{cohort}' AS cohort, cohort_seats, cohort_seats / nullif(all_seats, 0) AS seat_share,
       10000 * cohort_seats / nullif(candidates, 0) AS per_10k
FROM (SELECT city, sum(seats) AS all_seats,
             coalesce(sum(seats) FILTER (uniname IN (SELECT uni_name FROM {table})), 0) AS cohort_seats
      FROM {PLANS} WHERE city IS NOT NULL GROUP BY city)
LEFT JOIN ({CANDIDATES_BY_PROVINCE}) USING (city)"""
    for cohort, table in [
        ("985", "name_985"),
        ("211", "name_211"),
        ("first_class", "first_class"),
    ]
)

PROVINCE_FLOWS = f"""
SELECT city AS origin, destination, sum(seats) AS sum_plan,
       sum(seats) / nullif(sum(sum(seats)) OVER (PARTITION BY city), 0) AS origin_share
FROM {PLANS} LEFT JOIN (SELECT uni_name, min(city) AS destination FROM universities GROUP BY 1) ON uniname = uni_name
WHERE city IS NOT NULL GROUP BY city, destination"""

STUDENT_RECORD_SUMMARY = f"""
SELECT s.id AS student_id, s.sid, count(p.sid) AS n_records, count(DISTINCT p.uniname) AS n_universities,
       count(*) FILTER (p.city = s.city) AS n_home, sum(p.seats) AS sum_plan
FROM student s LEFT JOIN (SELECT * FROM {PLANS} WHERE sid NOT IN ('', 'None')) p ON s.sid = p.sid
GROUP BY s.id, s.sid"""

_SCORES = """(
SELECT city, exam_year AS "year", subject, score FROM student
WHERE city NOT IN ('', 'None') AND subject NOT IN ('', 'None') AND exam_year IS NOT NULL AND NOT isnan(score))"""

SCORE_RANKS = f"""
SELECT DISTINCT *, count(*) OVER (PARTITION BY city, "year", subject, score) AS n_students,
       count(*) OVER w AS n_at_or_above, cume_dist() OVER w AS top_share
FROM {_SCORES} WINDOW w AS (PARTITION BY city, "year", subject ORDER BY score DESC)"""

CUTOFF_SCORES = f"""
WITH ratios AS (
    SELECT city, "year"::INT AS "year", subject, candidates, sum_plan, sum_plan / candidates AS ratio
    FROM (SELECT city, "year", subject, sum(candidates)::BIGINT AS candidates
          FROM exam_candidates WHERE candidates > 0 AND {IS_YEAR} GROUP BY ALL)
    JOIN (SELECT city, "year", subject, sum(seats) AS sum_plan FROM {PLANS} WHERE seats > 0 GROUP BY ALL)
    USING (city, "year", subject)),
placed AS (
    SELECT *, row_number() OVER (exam ORDER BY score DESC) / count(*) OVER exam AS reached
    FROM {_SCORES} WINDOW exam AS (PARTITION BY city, "year", subject))
SELECT ratios.*, count(score) AS n_scores, max(score) FILTER (reached >= least(ratio, 1)) AS cutoff
FROM ratios LEFT JOIN placed USING (city, "year", subject) GROUP BY ALL"""

UNIVERSITY_YEARLY_CHANGE = f"""
WITH yearly AS (
    SELECT uniname, "year"::INT AS "year", sum(seats) AS plan_sum
    FROM {PLANS} WHERE uniname IS NOT NULL AND {IS_YEAR} GROUP BY 1, 2)
SELECT a.*, b.plan_sum AS previous_sum, a.plan_sum / nullif(b.plan_sum, 0) AS growth_ratio
FROM yearly a LEFT JOIN yearly b ON a.uniname = b.uniname AND a."year" = b."year" + 1"""

UNIVERSITY_CUMULATIVE_SHARE = f"""
SELECT uniname, plan_sum, row_number() OVER w AS place, sum(plan_sum) OVER w AS running_sum,
       sum(plan_sum) OVER w / sum(plan_sum) OVER () AS running_share
FROM (SELECT uniname, sum(seats) AS plan_sum FROM {PLANS} WHERE uniname IS NOT NULL AND seats > 0 GROUP BY 1)
WINDOW w AS (ORDER BY plan_sum DESC, uniname)"""

SEATS_BY_PARENT_UNIVERSITY = f"""
WITH RECURSIVE families(head, relative_name) AS (
    SELECT n, n FROM (SELECT uni_name AS n FROM universities UNION SELECT parent_name FROM universities)
    WHERE n IS NOT NULL
    UNION
    SELECT head, uni_name FROM families JOIN universities ON parent_name = relative_name WHERE uni_name IS NOT NULL)
SELECT head AS uni_name, count(*) AS n_members,
       coalesce(sum(plan_sum) FILTER (relative_name = head), 0) AS own_seats, coalesce(sum(plan_sum), 0) AS family_seats
FROM families LEFT JOIN ({SEATS_BY_UNIVERSITY}) ON relative_name = uniname GROUP BY head"""

TOP_UNIVERSITIES_PER_MAJOR = f"""
SELECT *, (rank() OVER (PARTITION BY m_code ORDER BY plan_sum DESC))::INT AS place
FROM (SELECT major_code AS m_code, uniname, sum(seats) AS plan_sum
      FROM {PLANS} WHERE uniname IS NOT NULL AND {HAS_MAJOR} AND seats IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

MAJOR_CONCENTRATION = f"""
SELECT m_code, sum(own) AS profess_cnt, count(*) AS n_universities, max(part) AS top_share,
       sum(part * part) AS concentration
FROM (SELECT major_code AS m_code, sum(seats) AS own,
             sum(seats) / sum(sum(seats)) OVER (PARTITION BY major_code) AS part
      FROM {PLANS} WHERE {IS_OFFER} GROUP BY major_code, uniname)
GROUP BY m_code"""

MAJOR_OFFERING_SPANS = f"""
WITH offered AS (
    SELECT DISTINCT uniname, major_code AS m_code, "year"::INT AS y
    FROM admissions WHERE uniname IS NOT NULL AND {HAS_MAJOR} AND {IS_YEAR}),
openings AS (SELECT * FROM offered EXCEPT SELECT uniname, m_code, y + 1 FROM offered),
closings AS (SELECT * FROM offered EXCEPT SELECT uniname, m_code, y - 1 FROM offered)
SELECT uniname, m_code, o.y AS first_year, min(c.y) AS last_year, min(c.y) - o.y + 1 AS n_years
FROM openings o JOIN closings c USING (uniname, m_code) WHERE c.y >= o.y GROUP BY uniname, m_code, o.y"""

MAJOR_GROWTH_SOURCES = f"""
WITH offered AS (
    SELECT major_code AS m_code, uniname, "year"::INT AS "year", sum(seats) AS these
    FROM {PLANS} WHERE {IS_OFFER} AND {IS_YEAR} GROUP BY 1, 2, 3)
SELECT m_code, "year",
       coalesce(sum(these) FILTER (those IS NULL), 0) AS opened,
       coalesce(sum(those) FILTER (these IS NULL), 0) AS closed,
       coalesce(sum(these - those) FILTER (these > those), 0) AS expanded,
       coalesce(sum(those - these) FILTER (these < those), 0) AS reduced
FROM offered FULL JOIN (SELECT m_code, uniname, "year" + 1 AS "year", these AS those FROM offered)
USING (m_code, uniname, "year")
WHERE "year" IN (SELECT "year" FROM offered INTERSECT SELECT "year" + 1 FROM offered) GROUP BY ALL"""

MAJOR_QUALIFIER_SEATS = rf"""
WITH found AS (
    SELECT record_no, major_code, seats,
           trim(unnest(regexp_extract_all(translate(profess, '（）', '()'), '\(([^()]*)\)', 1)), ' ') AS qualifier
    FROM (SELECT *, row_number() OVER () AS record_no FROM {PLANS}))
SELECT qualifier, count(*) AS n_rows, count(DISTINCT nullif(major_code, 'None')) AS n_majors, sum(seats) AS sum_plan
FROM (SELECT DISTINCT * FROM found) WHERE qualifier <> '' GROUP BY qualifier"""

CO_OFFERED_MAJORS = f"""
WITH offered AS (
    SELECT *, count(*) OVER (PARTITION BY major_code) AS n
    FROM (SELECT DISTINCT uniname, major_code FROM admissions WHERE uniname IS NOT NULL AND {HAS_MAJOR}))
SELECT a.major_code AS code_a, b.major_code AS code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT uniname) FROM offered) / (a.n * b.n) AS lift
FROM offered a JOIN offered b ON a.uniname = b.uniname AND a.major_code < b.major_code
GROUP BY a.major_code, b.major_code, a.n, b.n HAVING count(*) >= 3"""
