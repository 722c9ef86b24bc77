"""DuckDB reference queries for the expected output of each warehouse job."""

from seatwise.functions.sql import (
    COLUMNS,
    DELIVERED_FACTS,
    IS_YEAR,
    LATEST_VERSIONS,
    PARSED_LINES,
    VERSIONS,
    substitute_fact_table,
)
from seatwise.quality.sql import CLEAN_ADMISSIONS, REPAIR_ADMISSIONS
from seatwise.reports.sql import ALL_REPORTS

REFRESH_REPORTS = substitute_fact_table(
    ALL_REPORTS, f"SELECT {COLUMNS} FROM admissions UNION ALL {DELIVERED_FACTS}"
)

UPSERT_ADMISSIONS = f"""
WITH newest AS {LATEST_VERSIONS}
SELECT {COLUMNS}, 'kept' AS merge_action FROM admissions a WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.id = a.id)
UNION ALL
SELECT {COLUMNS}, CASE WHEN id IN (SELECT id FROM admissions) THEN 'updated' ELSE 'inserted' END FROM newest"""

WITHDRAW_DELIVERIES = f"""
WITH of_april AS (
    SELECT file_name FROM admission_lines GROUP BY file_name
    HAVING min(arrived_at) >= '2026-04-01 00:00:00+00' AND min(arrived_at) < '2026-05-01 00:00:00+00'),
versions AS MATERIALIZED (
    SELECT *, file_name IN (SELECT file_name FROM of_april) AS withdrawn,
           row_number() OVER (PARTITION BY id ORDER BY issue_time DESC, line_id DESC) AS age
    FROM {VERSIONS}),
remaining AS (SELECT * FROM versions WHERE NOT withdrawn QUALIFY age = min(age) OVER (PARTITION BY id))
SELECT {COLUMNS}, file_name AS source_file, age > 1 AS restored FROM remaining
UNION ALL
SELECT {COLUMNS}, NULL, EXISTS (SELECT 1 FROM versions v WHERE v.id = a.id)
FROM admissions a WHERE NOT EXISTS (SELECT 1 FROM remaining r WHERE r.id = a.id)"""

CLEANED_FACTS = substitute_fact_table(CLEAN_ADMISSIONS, REPAIR_ADMISSIONS)

COMPARE_CLEANED_REPORTS = f"""
SELECT coalesce(r.report, c.report) AS report, coalesce(r.item, c.item) AS item,
       CASE WHEN c.report IS NULL THEN 'raw' WHEN r.report IS NULL THEN 'cleaned' ELSE 'both' END AS found_in,
       r.label AS raw_label, c.label AS cleaned_label, r.seats AS raw_seats, c.seats AS cleaned_seats,
       r.ratio AS raw_ratio, c.ratio AS cleaned_ratio
FROM (SELECT DISTINCT * FROM ({ALL_REPORTS})) r
FULL JOIN (SELECT DISTINCT * FROM ({substitute_fact_table(ALL_REPORTS, CLEANED_FACTS)})) c
ON r.report = c.report AND r.item IS NOT DISTINCT FROM c.item"""

VALIDATE_DELIVERY = f"""
SELECT line_id, file_name,
       CASE WHEN line = '' THEN 'blank'
            WHEN n_fields <> 18 THEN 'field_count'
            WHEN id = 'id' THEN 'header'
            WHEN regexp_full_match(id, '[0-9]+') IS NOT TRUE THEN 'bad_id'
            WHEN {IS_YEAR} IS NOT TRUE THEN 'bad_year'
            WHEN seats IS NULL OR seats < 0 THEN 'bad_plan'
            WHEN coalesce(city, '') IN ('', 'None') OR coalesce(major_code, '') IN ('', 'None')
              OR coalesce(uniname, '') IN ('', 'None') THEN 'missing_key'
            ELSE 'ok' END AS verdict
FROM {PARSED_LINES}"""

SKIP_RESENT_FILES = """
WITH files AS (
    SELECT file_name, count(*) AS n_lines, min(arrived_at) AS arrival, list_sort(list(line)) AS lines
    FROM admission_lines GROUP BY file_name)
SELECT *, file_name = original_name AS loaded
FROM (SELECT file_name, n_lines,
             first_value(file_name) OVER (PARTITION BY lines ORDER BY arrival, file_name) AS original_name
      FROM files)"""

PLAN_VERSION_HISTORY = f"""
WITH starts AS (
    SELECT id, "plan", issue_time, line_id FROM {VERSIONS}
    WINDOW w AS (PARTITION BY id ORDER BY issue_time, line_id)
    QUALIFY row_number() OVER w = 1 OR "plan" IS DISTINCT FROM lag("plan") OVER w)
SELECT id, (row_number() OVER v)::INT AS version_no, "plan", issue_time AS valid_from,
       lead(issue_time) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY id ORDER BY issue_time, line_id)"""
