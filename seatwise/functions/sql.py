"""Shared SQL fragments for the `sql` modules.

Those modules define a DuckDB reference implementation of each query, over views named after the input tables. The
tests compare the Spark results against them.
"""

from seatwise.schemas import ADMISSION_COLUMNS

COLUMNS = ", ".join(f'"{name}"' for name in ADMISSION_COLUMNS)

SEATS = r"""
CASE WHEN regexp_full_match("plan", '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
      AND isfinite(try_cast("plan" AS DOUBLE))
     THEN try_cast("plan" AS DOUBLE) END"""

IS_YEAR = """regexp_full_match("year", '[0-9]{4}')"""
HAS_MAJOR = "major_code <> 'None'"
IS_OFFER = f"seats > 0 AND uniname IS NOT NULL AND {HAS_MAJOR}"

PLANS = f"(SELECT *, {SEATS} AS seats FROM admissions)"

_FIELDS = ", ".join(
    rf"""nullif(f[{n}], '\N') AS "{name}" """
    for n, name in enumerate(ADMISSION_COLUMNS, 1)
)
PARSED_LINES = f"""(
SELECT *, {SEATS} AS seats, coalesce(issued_at, arrived_at) AS issue_time
FROM (SELECT * EXCLUDE (f), len(f) AS n_fields, {_FIELDS}
      FROM (SELECT *, string_split(line, chr(9)) AS f FROM admission_lines)))"""

VERSIONS = f"(SELECT * FROM {PARSED_LINES} WHERE n_fields = 18 AND regexp_full_match(id, '[0-9]+'))"
LATEST_VERSIONS = f"""(
SELECT * FROM {VERSIONS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY issue_time DESC, line_id DESC) = 1)"""

DELIVERED_FACTS = f"SELECT {COLUMNS} FROM {PARSED_LINES}"


def substitute_fact_table(query: str, facts_query: str) -> str:
    """Wrap `query` so that its references to the fact table resolve to the result of `facts_query`."""
    return f"WITH facts AS ({facts_query}) SELECT * FROM (WITH admissions AS (SELECT * FROM facts) SELECT * FROM ({query}))"
