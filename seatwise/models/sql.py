"""DuckDB reference queries for the deterministic models."""

from seatwise.functions.sql import HAS_MAJOR, IS_YEAR, PLANS
from seatwise.reports.sql import CANDIDATES_BY_PROVINCE

FORECAST_MAJOR_SEATS = f"""
SELECT m_code, count(*)::INT AS n_years,
       (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) AS slope,
       avg(y) - slope * avg(x) AS forecast
FROM (SELECT major_code AS m_code, "year"::INT - 2026 AS x, sum(seats) AS y
      FROM {PLANS} WHERE seats IS NOT NULL AND {HAS_MAJOR} AND {IS_YEAR} AND "year" < '2026' GROUP BY ALL)
GROUP BY m_code HAVING count(*) >= 3"""

_IPF_ITERATION_CTES = "".join(
    f""",
fitted_{step + 1} AS (
    SELECT * REPLACE (v * sum(sum_plan) OVER (PARTITION BY uniname) / sum(v) OVER (PARTITION BY uniname) AS v)
    FROM (SELECT * REPLACE (v * goal / sum(v) OVER (PARTITION BY city) AS v) FROM fitted_{step}))"""
    for step in range(10)
)
BALANCE_SEATS_TO_CANDIDATES = f"""
WITH cells AS (
    SELECT uniname, city, candidates, sum(seats) AS sum_plan FROM {PLANS} JOIN ({CANDIDATES_BY_PROVINCE}) USING (city)
    WHERE seats > 0 AND uniname IS NOT NULL AND candidates > 0 GROUP BY ALL),
fitted_0 AS (
    SELECT uniname, city, sum_plan, sum_plan AS v,
           sum(sum_plan) OVER () * candidates
               / (SELECT sum(candidates) FROM (SELECT DISTINCT city, candidates FROM cells)) AS goal
    FROM cells){_IPF_ITERATION_CTES}
SELECT uniname, city, sum_plan, v AS balanced_seats FROM fitted_10"""
