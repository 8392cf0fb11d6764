"""DuckDB reference queries for the file jobs."""

from snapledger.plans.common_sql import LINES, STATES, each, parse_iso_date

READ_SNAPSHOT_FILES = f"WITH {LINES} SELECT * FROM file_rows"

SNAPSHOT_FILE_AUDIT = f"""
WITH {LINES}
SELECT file_date, file_name,
       bool_or(line_no = 1 AND text = '{each("{0}", separator="|")}') AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (line_no <> 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data AND len(fields) < 12) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 12) AS long_lines,
       count(*) FILTER (is_data AND coalesce(fields[2], '') = '') AS keyless_lines
FROM (SELECT *, line_no <> 1 AND trim(text, ' ') <> '' AS is_data FROM lines) GROUP BY ALL
"""

EXPORT_SNAPSHOT_FILES = f"""
WITH {STATES}
SELECT snapshot_date, {each("nullif({0}, '') AS {0}")} FROM states WHERE customer_number <> ''
"""

TYPED_CUSTOMER_TABLE = f"""
SELECT * EXCLUDE (a, b, c)
         REPLACE (a AS valid_from_date, nullif(b, DATE '9999-12-31') AS valid_to_date,
                  c AS birth_date),
       coalesce(b = DATE '9999-12-31', false) AS open_ended,
       (t.valid_from_date IS NOT NULL AND a IS NULL)::INT
           + (t.valid_to_date IS NOT NULL AND b IS NULL)::INT
           + (t.birth_date IS NOT NULL AND c IS NULL)::INT AS bad_dates
FROM (SELECT *, {parse_iso_date("valid_from_date")} AS a, {parse_iso_date("valid_to_date")} AS b,
             {parse_iso_date("birth_date")} AS c
      FROM customer_master) t
"""

SORTED_CUSTOMER_LISTING = """
SELECT rank() OVER (ORDER BY last_name NULLS FIRST) AS sort_rank, * FROM customer_master
"""
