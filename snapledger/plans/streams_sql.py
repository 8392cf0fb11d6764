"""DuckDB reference queries that compute the final results of the streaming jobs in batch."""

from snapledger.plans.common_sql import (
    CHANGES,
    COLUMNS,
    LAST_POSITION,
    PAIRS,
    customer_select_list,
)
from snapledger.plans.validation_sql import typed_records_cte

STREAM_SNAPSHOT_LOAD = f"""
WITH {PAIRS}
SELECT {COLUMNS}, changed_tag, change_count
FROM states
JOIN (SELECT number, max(tag_name) AS changed_tag, count(*)::INT AS change_count
      FROM pairs WHERE cdc IS NOT NULL GROUP BY ALL) ON number = customer_number
WHERE pos = {LAST_POSITION}
"""

STREAM_APPLY_CHANGES = f"""
WITH {CHANGES}
SELECT {customer_select_list("customer_number", "CASE WHEN cdc <> 'D' THEN {0} END")}, change_id,
       cdc = 'D' AS is_deleted
FROM last_changes
UNION ALL
SELECT *, NULL, false FROM customer_master ANTI JOIN changes USING (customer_number)
"""

STREAM_DEDUP_CHANGES = """
SELECT DISTINCT change_id, changed_at, customer_number, cdc,
       CASE WHEN customer_number IS NULL THEN 'no_key'
            WHEN cdc IN ('I', 'U', 'D') THEN 'accepted' ELSE 'bad_code' END AS route,
       sent_at > changed_at + INTERVAL 1 HOUR AS is_late
FROM customer_deltas
"""

STREAM_CHANGE_RATE = f"""
WITH {CHANGES}
SELECT date_trunc('hour', changed_at) AS hour_start, entity_id,
       count(*) FILTER (cdc = 'I') AS inserts, count(*) FILTER (cdc = 'U') AS updates,
       count(*) FILTER (cdc = 'D') AS deletes
FROM changes GROUP BY ALL
"""

_IN_ORDER = "OVER (PARTITION BY customer_number ORDER BY changed_at, change_id)"

STREAM_EDIT_BURSTS = f"""
WITH {CHANGES},
marked AS (
    SELECT *, coalesce(changed_at > lag(changed_at) {_IN_ORDER} + INTERVAL 30 MINUTE, true) AS starts
    FROM changes)
SELECT customer_number, min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       count(*) AS change_count, last(change_id ORDER BY changed_at, change_id) AS last_change_id,
       last(cdc ORDER BY changed_at, change_id) AS last_cdc
FROM (SELECT *, sum(starts::INT) {_IN_ORDER} AS burst FROM marked) GROUP BY customer_number, burst
"""

STREAM_CHANGE_INTERVALS = f"""
WITH {CHANGES},
boundaries AS (
    SELECT * FROM changes
    QUALIFY cdc = 'D' OR lag(cdc) {_IN_ORDER} = 'D'
         OR [{COLUMNS}] IS DISTINCT FROM lag([{COLUMNS}]) {_IN_ORDER})
SELECT change_id, {COLUMNS}, changed_at AS known_from, lead(changed_at) {_IN_ORDER} AS known_to
FROM boundaries QUALIFY cdc <> 'D'
"""

STREAM_FEED_REPLICA = """
SELECT customer_number, country_code, postal_code, city, street,
       count(*) FILTER (change_type = 'INSERT') - count(*) FILTER (change_type = 'DELETE') AS copies
FROM customer_log SEMI JOIN table_commits USING (snapshot_id) GROUP BY ALL HAVING copies > 0
"""

STREAM_PORTFOLIO_VALIDATION = f"""
WITH {typed_records_cte()}
SELECT record_id, delivery_date,
       CASE WHEN NOT numbers_ok THEN 'bad_number' WHEN NOT indicator_ok THEN 'bad_indicator'
            WHEN coalesce(gs07_fecmodi, '') = '' THEN 'accepted'
            WHEN modification_date IS NULL THEN 'date_warning'
            WHEN NOT date_ok THEN 'bad_date' ELSE 'accepted' END AS route
FROM typed
"""
