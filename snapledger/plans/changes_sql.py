"""DuckDB reference queries for the change log jobs."""

from snapledger.layout import ADDRESS_COLUMNS, CUSTOMER
from snapledger.plans.common_sql import (
    LAST_POSITION,
    PAIRS,
    STATES,
    changed_column_names,
    each,
    loaded,
    differs_ignoring_nulls,
    customer_select_list,
    same,
)

CHANGE_LOG_PLAIN = f"""
SELECT {customer_select_list("coalesce(s.customer_number, t.customer_number)", "s.{0}")},
       CASE WHEN s.customer_number = t.customer_number THEN 'U'
            WHEN s.customer_number IS NOT NULL THEN 'I' ELSE 'D' END AS cdc
FROM customer_master t
FULL JOIN (FROM customer_snapshots
           WHERE snapshot_date = (SELECT min(snapshot_date) FROM customer_snapshots)) s
    ON s.customer_number = t.customer_number
WHERE (s.customer_number = t.customer_number) IS NULL OR {differs_ignoring_nulls("t", "s")}
"""

CHANGE_LOG_NULL_SAFE = f"""
WITH {PAIRS}
SELECT snapshot_date, {customer_select_list("number", "new.{0}")}, cdc FROM pairs WHERE cdc IS NOT NULL
"""

CHANGE_LOG_COMPOSITE_KEY = f"""
WITH {STATES},
addresses AS (
    SELECT * FROM customer_snapshots JOIN days USING (snapshot_date)
    WHERE customer_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pos, entity_id, customer_number ORDER BY record_id DESC) = 1)
SELECT d.snapshot_date, {each("coalesce(n.{0}, o.{0}) AS {0}", CUSTOMER.columns[:2])},
       {each("n.{0}", ADDRESS_COLUMNS)},
       CASE WHEN n.pos IS NULL THEN 'D' WHEN o.pos IS NULL THEN 'I' ELSE 'U' END AS cdc
FROM addresses o FULL JOIN addresses n ON {same("o", "n", CUSTOMER.columns[:2])} AND o.pos + 1 = n.pos
JOIN days d ON d.pos = coalesce(n.pos, o.pos + 1)
WHERE n.pos IS NULL OR o.pos IS NULL OR NOT {same("o", "n", ADDRESS_COLUMNS)}
"""

_CHANGED_CELLS_SQL = each(
    """SELECT snapshot_date, number AS customer_number, '{0}' AS column_name,
              old.{0} AS old_value, new.{0} AS new_value
       FROM pairs WHERE cdc = 'U' AND old.{0} IS DISTINCT FROM new.{0}""",
    CUSTOMER.attributes,
    " UNION ALL ",
)

COLUMN_LEVEL_CHANGES = f"WITH {PAIRS} {_CHANGED_CELLS_SQL}"

MISPLACED_VALUE_CHANGES = f"""
WITH {PAIRS}, cells AS MATERIALIZED ({_CHANGED_CELLS_SQL})
SELECT snapshot_date, customer_number, lost.column_name AS from_column, got.column_name AS to_column,
       got.new_value AS moved_value, coalesce(lost.new_value = got.old_value, false) AS swapped
FROM cells got JOIN cells lost USING (snapshot_date, customer_number)
WHERE got.new_value = lost.old_value AND got.new_value <> ''
QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_number, to_column
                           ORDER BY list_position([{each("'{0}'")}], from_column)) = 1
"""

STALE_ROWS_AUDIT = f"""
WITH RECURSIVE {STATES}, {loaded()},
compared AS (
    SELECT s.pos, s.customer_number, {changed_column_names("t", "s")} AS stale_columns
    FROM loaded t JOIN states s USING (pos, customer_number))
SELECT customer_number, stale_columns, days.snapshot_date AS stale_since
FROM compared c
JOIN (SELECT customer_number, max(pos) AS fresh FROM compared WHERE stale_columns = '' GROUP BY ALL)
    USING (customer_number)
JOIN days ON days.pos = fresh + 1
WHERE c.pos = {LAST_POSITION} AND stale_columns <> ''
"""

_EDIT_DESCRIPTIONS_SQL = each(
    """CASE WHEN old.{0} IS DISTINCT FROM new.{0}
            THEN '{0}: ' || coalesce(old.{0}, '(null)') || ' -> ' || coalesce(new.{0}, '(null)') END"""
)

READABLE_CHANGELOG = f"""
WITH {PAIRS}
SELECT snapshot_date, number AS customer_number, strftime(snapshot_date, '%m-%Y') AS month_label,
       CASE cdc WHEN 'I' THEN 'record added' WHEN 'D' THEN 'record deleted'
                ELSE concat_ws(', ', {_EDIT_DESCRIPTIONS_SQL}) END AS entry
FROM pairs WHERE cdc IS NOT NULL AND pos > 0
"""

# DuckDB lowercases character by character, while Unicode's default rules keep the dot of a dotted capital I.
_NORMALIZE_TEXT_TEMPLATE = """nullif(trim(regexp_replace(
    lower(replace(nfc_normalize({0}), chr(304), 'i' || chr(775))), ' +', ' ', 'g'), ' '), '')"""

CHANGE_LOG_IGNORING_COSMETICS = f"""
WITH {PAIRS}
SELECT snapshot_date, customer_number, count(*)::INT AS changed_columns,
       count(*) FILTER ({each(_NORMALIZE_TEXT_TEMPLATE, ("old_value", "new_value"), " IS DISTINCT FROM ")})::INT
           AS real_columns,
       real_columns = 0 AS is_cosmetic
FROM ({_CHANGED_CELLS_SQL}) GROUP BY snapshot_date, customer_number
"""

KEY_GUARD_REPORT = f"""
SELECT snapshot_date, customer_number, count(*) AS row_count,
       count(DISTINCT [{each("{0}")}]) AS distinct_rows, max(record_id) AS last_record_id,
       CASE WHEN customer_number IS NULL THEN 'null_key'
            WHEN distinct_rows = 1 THEN 'repeated' ELSE 'conflicting' END AS problem
FROM customer_snapshots GROUP BY snapshot_date, customer_number
HAVING customer_number IS NULL OR count(*) > 1
"""

MASS_DELETE_GUARD = f"""
WITH {PAIRS}
SELECT snapshot_date, number AS customer_number, old.entity_id AS entity_id,
       count(*) FILTER (cdc = 'D') OVER entity / count(*) OVER entity AS vanished_share,
       vanished_share > 0.6 AS withheld
FROM pairs WHERE old.customer_number IS NOT NULL
WINDOW entity AS (PARTITION BY pos, old.entity_id)
QUALIFY cdc = 'D'
"""

CHANGE_SUMMARY_TOTALS = f"""
WITH {PAIRS}
SELECT grouping(snapshot_date, entity_id, cdc)::INT AS total_level, snapshot_date, entity_id, cdc,
       count(*) AS change_count, count(DISTINCT number) AS customers
FROM (SELECT *, CASE cdc WHEN 'D' THEN old.entity_id ELSE new.entity_id END AS entity_id
      FROM pairs WHERE cdc IS NOT NULL)
GROUP BY CUBE (snapshot_date, entity_id, cdc) HAVING count(*) > 0
"""

CHANGE_AUDIT_SAMPLE = f"""
WITH {PAIRS}
SELECT snapshot_date, cdc,
       row_number() OVER (stratum ORDER BY sha256(snapshot_date || '|' || number))::INT AS draw_no,
       number AS customer_number, count(*) OVER stratum AS population
FROM pairs WHERE cdc IS NOT NULL
WINDOW stratum AS (PARTITION BY snapshot_date, cdc)
QUALIFY draw_no <= 20
"""
