"""DuckDB reference queries for the profiling jobs, including exact baselines for the estimates."""

from snapledger.plans.common_sql import COLUMNS, STATES, each

_UNPIVOTED = each(
    "SELECT snapshot_date, entity_id, '{0}' AS column_name, {0} AS value FROM customer_snapshots",
    separator=" UNION ALL ",
)
_KEYED = f"""
keyed AS (
    SELECT snapshot_date, entity_id, customer_number, [{COLUMNS}] AS whole
    FROM customer_snapshots WHERE customer_number IS NOT NULL)
"""

SNAPSHOT_COLUMN_PROFILE = f"""
SELECT snapshot_date, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT snapshot_date, column_name, value, count(*) AS n FROM ({_UNPIVOTED}) GROUP BY ALL)
GROUP BY ALL
"""

SNAPSHOT_VALUE_DRIFT = f"""
WITH {STATES},
shares AS MATERIALIZED (
    SELECT pos, entity_id, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY pos, entity_id, column_name) AS share
    FROM ({_UNPIVOTED}) JOIN days USING (snapshot_date)
    WHERE column_name NOT IN ('entity_id', 'customer_number')
    GROUP BY pos, entity_id, column_name, value),
compared AS (
    SELECT pos, entity_id, column_name, value, sum(share) AS later, sum(earlier) AS earlier
    FROM (SELECT *, 0 AS earlier FROM shares
          UNION ALL SELECT pos + 1, entity_id, column_name, value, 0, share FROM shares)
    GROUP BY ALL)
SELECT snapshot_date, entity_id, column_name, sum(abs(later - earlier)) / 2 AS drift,
       coalesce(sum(later) FILTER (value IS NULL), 0) AS null_share
FROM compared JOIN days USING (pos) GROUP BY ALL HAVING sum(later) > 0 AND sum(earlier) > 0
"""

EXACT_DISTINCT_CUSTOMERS = f"""
WITH {_KEYED}
SELECT cell.snapshot_date, cell.entity_id,
       count(*) FILTER (k.snapshot_date = cell.snapshot_date) AS row_count,
       count(DISTINCT customer_number) FILTER (k.snapshot_date = cell.snapshot_date) AS customers,
       count(DISTINCT customer_number) AS customers_so_far, count(DISTINCT whole) AS versions_so_far
FROM (SELECT DISTINCT snapshot_date, entity_id FROM keyed) cell
JOIN keyed k ON k.entity_id IS NOT DISTINCT FROM cell.entity_id AND k.snapshot_date <= cell.snapshot_date
GROUP BY ALL
"""

_JACCARD = """(SELECT avg((days = 2)::INT) FROM (
                   SELECT count(DISTINCT snapshot_date) AS days FROM keyed
                   WHERE snapshot_date IN (a.day, b.day) GROUP BY {0}))"""

EXACT_SNAPSHOT_OVERLAP = f"""
WITH {_KEYED}, days AS (SELECT DISTINCT snapshot_date AS day FROM keyed)
SELECT a.day AS earlier_date, b.day AS later_date,
       {_JACCARD.format("customer_number")} AS key_overlap, {_JACCARD.format("whole")} AS row_overlap
FROM days a JOIN days b ON a.day < b.day
"""

EXACT_DELAYS = """
SELECT entity_id, list(delay ORDER BY delay) AS delays
FROM (SELECT DISTINCT change_id, entity_id, (epoch_us(sent_at) - epoch_us(changed_at)) / 1e6 AS delay
      FROM customer_deltas)
GROUP BY ALL
"""

EXACT_VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS n FROM ({_UNPIVOTED}) WHERE value IS NOT NULL GROUP BY ALL
"""
