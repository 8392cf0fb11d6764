"""DuckDB reference queries for the load jobs."""

from snapledger.plans.common_sql import (
    COLUMNS,
    LAST_POSITION,
    LINES,
    PAIRS,
    STATES,
    each,
    loaded,
    differs_ignoring_nulls,
    customer_select_list,
    same,
)

MONTHLY_FILE_LOAD = f"""
WITH RECURSIVE {LINES},
days AS (
    SELECT file_date, (row_number() OVER (ORDER BY file_date) - 1)::INT AS pos
    FROM (SELECT DISTINCT file_date FROM customer_lines)),
states AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY pos, customer_number) AS variants
    FROM (SELECT DISTINCT pos, {COLUMNS} FROM file_rows JOIN days USING (file_date))
    WHERE customer_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pos, customer_number) = 1),
{loaded(held="s.variants > 1")}
SELECT {COLUMNS} FROM loaded WHERE pos = {LAST_POSITION}
"""

SINGLE_MERGE_LOAD = f"""
WITH RECURSIVE {STATES}, {loaded("SELECT * FROM customer_master")}
SELECT tag_name, pos AS tag_position, {COLUMNS} FROM loaded JOIN days USING (pos)
"""

_RELOADED = f"if(t.customer_number IS NULL OR {differs_ignoring_nulls('t', 's')}, s.{{0}}, t.{{0}})"
NAMED_TABLE_LIFECYCLE = f"""
WITH RECURSIVE {STATES}, {loaded()}
FROM (SELECT unnest(['loaded', 'past']) AS reading, pos AS ordinal, {COLUMNS} FROM loaded WHERE pos = {LAST_POSITION} - 1
      UNION ALL SELECT 'rolled_back', {LAST_POSITION}, {COLUMNS} FROM loaded WHERE pos = 0
      UNION ALL SELECT 'reloaded', {LAST_POSITION} + 1, {each(_RELOADED)}
      FROM states s LEFT JOIN (FROM loaded WHERE pos = 0) t ON s.customer_number = t.customer_number
      WHERE s.pos = {LAST_POSITION})
WHERE {LAST_POSITION} > 0
"""

MONTHLY_CHANGE_REPORTS = f"""
WITH RECURSIVE {STATES}, {loaded()}
SELECT d.snapshot_date, {customer_select_list("coalesce(n.customer_number, o.customer_number)", "n.{0}")},
       CASE WHEN n.pos IS NULL THEN 'D' WHEN o.pos IS NULL THEN 'I' ELSE 'U' END AS cdc
FROM loaded o FULL JOIN loaded n ON o.customer_number = n.customer_number AND o.pos + 1 = n.pos
JOIN days d ON d.pos = coalesce(n.pos, o.pos + 1)
WHERE NOT {same("o", "n")}
"""

MONTHLY_LOAD_CHANGE_FEED = f"""
WITH RECURSIVE {STATES}, {loaded()},
earlier AS (SELECT * REPLACE (pos + 1 AS pos) FROM loaded WHERE pos < {LAST_POSITION})
SELECT {COLUMNS}, _change_type, pos AS _change_ordinal, (pos + 1)::BIGINT AS _commit_snapshot_id
FROM (SELECT *, 'INSERT' AS _change_type FROM (FROM loaded EXCEPT FROM earlier)
      UNION ALL SELECT *, 'DELETE' FROM (FROM earlier EXCEPT FROM loaded))
"""

MONTHLY_STEP_ON_STORED_TABLE = f"""
WITH {STATES}, state AS (SELECT {COLUMNS} FROM states WHERE pos = 0)
SELECT tag_name, step.*
FROM days,
     (SELECT *, 'INSERT' AS _change_type FROM (FROM state EXCEPT ALL FROM customer_master)
      UNION ALL SELECT *, 'DELETE' FROM (FROM customer_master EXCEPT ALL FROM state)) step
WHERE pos = 0
"""

LOAD_RESTART_AFTER_STOP = f"""
WITH {PAIRS}
SELECT days.tag_name, pos AS ordinal,
       count(*) FILTER (cdc = 'I') AS inserted, count(*) FILTER (cdc = 'U') AS updated,
       count(*) FILTER (cdc = 'D') AS deleted, count(new.customer_number) AS total_rows
FROM days LEFT JOIN pairs USING (pos) GROUP BY ALL
"""

VALIDATED_SNAPSHOT_LOAD = f"""
WITH {STATES},
assessed AS (
    SELECT s.*, EXISTS (
        SELECT 1
        FROM (SELECT *, CASE field_name {each("WHEN '{0}' THEN s.{0}", separator=" ")} END AS value
              FROM field_specs WHERE field_name IN ({each("'{0}'")}))
        WHERE (value IS NULL AND NOT is_nullable) OR length(value) > max_length) AS bad
    FROM states s),
accepted AS (
    SELECT pos FROM days
    EXCEPT SELECT pos FROM assessed GROUP BY pos HAVING count_if(bad) * 10 > count(*) * 6),
kept AS (SELECT * FROM assessed WHERE pos IN (FROM accepted)),
last_good AS (
    SELECT * FROM kept WHERE NOT bad
    QUALIFY row_number() OVER (PARTITION BY customer_number ORDER BY pos DESC) = 1)
SELECT {COLUMNS}, snapshot_date AS confirmed_on
FROM last_good g
WHERE (SELECT count(*) FROM accepted a WHERE a.pos > g.pos)
    = (SELECT count(*) FROM kept k WHERE k.pos > g.pos AND k.customer_number = g.customer_number)
"""

LATE_SNAPSHOT_BACKFILL = f"""
WITH {PAIRS},
new_log AS (SELECT pos, number, cdc AS new_cdc FROM pairs WHERE pos IN (2, 3)),
old_log AS (
    SELECT 3 AS pos, coalesce(n.customer_number, o.customer_number) AS number,
           CASE WHEN n.pos IS NULL THEN 'D' WHEN o.pos IS NULL THEN 'I'
                WHEN NOT {same("o", "n")} THEN 'U' END AS old_cdc
    FROM (FROM states WHERE pos = 1) o
    FULL JOIN (FROM states WHERE pos = 3) n ON o.customer_number = n.customer_number)
SELECT snapshot_date, number AS customer_number, old_cdc, new_cdc
FROM old_log FULL JOIN new_log USING (pos, number) JOIN days USING (pos)
WHERE old_cdc IS DISTINCT FROM new_cdc
"""

SOFT_DELETE_LOAD = f"""
WITH {STATES}
SELECT {COLUMNS}, min(s.snapshot_date) OVER (PARTITION BY customer_number) AS first_seen,
       d.pos IS NOT NULL AS is_deleted, d.snapshot_date AS deleted_on
FROM states s LEFT JOIN days d ON d.pos = s.pos + 1
QUALIFY row_number() OVER (PARTITION BY customer_number ORDER BY s.pos DESC) = 1
"""

LOAD_RECONCILIATION = f"""
WITH RECURSIVE {STATES}, {loaded()},
compared AS (
    SELECT pos, {COLUMNS}, sum(delivered) AS delivered, sum(1 - delivered) AS stored
    FROM (SELECT pos, {COLUMNS}, 1 AS delivered FROM states UNION ALL SELECT *, 0 FROM loaded)
    GROUP BY ALL)
SELECT snapshot_date, entity_id, sum(delivered)::BIGINT AS delivered_rows,
       sum(stored)::BIGINT AS stored_rows, bool_and(delivered = stored) AS in_sync
FROM compared JOIN days USING (pos) GROUP BY ALL
"""
