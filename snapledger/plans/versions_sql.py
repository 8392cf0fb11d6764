"""DuckDB SQL equivalents of the history and time travel jobs."""

from snapledger.plans.common_sql import COLUMNS, each, customer_select_list, same

_LOG = f"""
commits AS (
    SELECT *, (row_number() OVER (ORDER BY made_current_at, snapshot_id) - 1)::INT AS ordinal
    FROM table_commits),
tags AS (SELECT tag_name, ordinal FROM table_tags JOIN commits USING (snapshot_id)),
entries AS (
    SELECT *, CASE change_type WHEN 'INSERT' THEN 1 ELSE -1 END AS sign
    FROM customer_log JOIN commits USING (snapshot_id) WHERE change_type IN ('INSERT', 'DELETE')),
net AS (SELECT snapshot_id, ordinal, {COLUMNS}, sum(sign)::BIGINT AS n FROM entries GROUP BY ALL)
"""
_LATEST_ORDINAL = "(SELECT max(ordinal) FROM commits)"
_CHANGE_TYPE = "CASE WHEN n > 0 THEN 'INSERT' ELSE 'DELETE' END"


def _tag_ordinal(tag_name: str) -> str:
    return f"(SELECT ordinal FROM tags WHERE tag_name = '{tag_name}')"


def _held(ordinals_sql: str) -> str:
    """Build a subquery for the live rows and their count ``n`` at each ordinal in ``ordinals_sql``."""
    return f"""(SELECT at_commit.ordinal, {COLUMNS}, sum(sign)::BIGINT AS n
                FROM ({ordinals_sql}) at_commit (ordinal) JOIN entries e ON e.ordinal <= at_commit.ordinal
                GROUP BY ALL HAVING sum(sign) > 0)"""


def _copies(counts_sql: str) -> str:
    return f"(SELECT *, unnest(range(abs(n))) AS copy_no FROM {counts_sql})"


def _gained(start: str, end: str) -> str:
    return f"""(SELECT {COLUMNS}, sum(n)::BIGINT AS n
                FROM (FROM {_held(end)} UNION ALL SELECT * REPLACE (-n AS n) FROM {_held(start)})
                WHERE {start} IS NOT NULL AND {end} IS NOT NULL GROUP BY ALL HAVING sum(n) <> 0)"""


VERSION_HISTORY = f"""
WITH {_LOG}
SELECT *, ordinal = 0 AS is_first, ordinal = {_LATEST_ORDINAL} AS is_latest,
       (SELECT string_agg(tag_name, ',' ORDER BY tag_name) FROM table_tags t
        WHERE t.snapshot_id = c.snapshot_id) AS tag_names
FROM commits c
"""

VERSION_DETAILS = f"""
WITH {_LOG},
totals AS (
    SELECT ordinal, count(*) FILTER (sign = 1) AS added_rows,
           count(*) FILTER (sign = -1) AS removed_rows
    FROM commits LEFT JOIN entries USING (ordinal) GROUP BY ALL),
numbers AS (
    SELECT ordinal, sum(greatest(n, 0)) AS added, sum(greatest(-n, 0)) AS removed
    FROM net GROUP BY ordinal, customer_number),
outcomes AS (
    SELECT ordinal, coalesce(sum(added), 0) AS really_added,
           count(*) FILTER (added > 0 AND removed = 0) AS inserted,
           count(*) FILTER (added > 0 AND removed > 0) AS updated,
           count(*) FILTER (added = 0 AND removed > 0) AS deleted
    FROM commits LEFT JOIN numbers USING (ordinal) GROUP BY ALL)
SELECT snapshot_id, ordinal, operation, added_rows, removed_rows,
       (added_rows - really_added)::BIGINT AS carried_rows, inserted, updated, deleted,
       sum(added_rows - removed_rows) OVER (ORDER BY ordinal)::BIGINT AS net_rows
FROM commits JOIN totals USING (ordinal) JOIN outcomes USING (ordinal)
"""

TAG_DAILY_VERSIONS = """
WITH requests AS (
    SELECT strftime(made_current_at, '%Y_%m_%d') AS tag_name,
           last(snapshot_id ORDER BY made_current_at, snapshot_id) AS snapshot_id
    FROM table_commits GROUP BY 1)
SELECT *, 'created' AS status FROM requests ANTI JOIN table_tags USING (tag_name)
UNION ALL
SELECT tag_name, snapshot_id,
       CASE WHEN tag_name IN (SELECT tag_name FROM requests) THEN 'refused' ELSE 'untouched' END
FROM table_tags
"""

READ_CURRENT_STATE = (
    f"WITH {_LOG} SELECT {COLUMNS} FROM {_copies(_held(_LATEST_ORDINAL))}"
)

READ_AS_OF_TAG = (
    f"WITH {_LOG} SELECT {COLUMNS} FROM {_copies(_held(_tag_ordinal('2024_01_01')))}"
)

READ_ALL_TAGS = f"""
WITH {_LOG}
SELECT tag_name, ordinal, {COLUMNS}
FROM {_copies(_held("SELECT DISTINCT ordinal FROM tags"))} JOIN tags USING (ordinal)
"""

POINT_IN_TIME_LOOKUP = f"""
WITH {_LOG},
requests AS (
    SELECT DISTINCT request_id, customer_number AS number,
           (SELECT max(ordinal) FROM commits WHERE as_of IS NULL OR made_current_at <= as_of) AS asked
    FROM customer_requests WHERE kind = 'lookup'),
answers AS (
    SELECT request_id, {COLUMNS}
    FROM requests JOIN entries ON customer_number = number AND ordinal <= asked
    GROUP BY ALL HAVING sum(sign) > 0)
SELECT request_id, snapshot_id, a.customer_number IS NOT NULL AS found, {customer_select_list("number", "a.{0}")}
FROM requests LEFT JOIN answers a USING (request_id) LEFT JOIN commits ON ordinal = asked
"""

CURRENT_ROW_ORIGINS = f"""
WITH {_LOG},
balances AS (SELECT *, sum(n) OVER (PARTITION BY {COLUMNS} ORDER BY ordinal) AS held FROM net)
SELECT {COLUMNS}, copies, snapshot_id, ordinal, made_current_at AS held_since
FROM (SELECT {COLUMNS}, sum(n)::BIGINT AS copies, max(ordinal) FILTER (held > 0 AND held <= n) AS ordinal
      FROM balances GROUP BY {COLUMNS} HAVING sum(n) > 0)
JOIN commits USING (ordinal)
"""

CHANGE_FEED_FIRST_ROWS = f"""
WITH {_LOG}
SELECT row_number() OVER (
           ORDER BY last_name NULLS FIRST, ordinal, change_type, {each("{0} NULLS FIRST")})::INT
           AS row_no,
       {COLUMNS}, change_type AS _change_type, ordinal AS _change_ordinal,
       snapshot_id AS _commit_snapshot_id
FROM entries QUALIFY row_no <= 100
"""

CHANGELOG_BETWEEN_VERSIONS = f"""
WITH {_LOG}
SELECT {COLUMNS}, {_CHANGE_TYPE} AS _change_type, ordinal AS _change_ordinal,
       snapshot_id AS _commit_snapshot_id
FROM {_copies("net")} WHERE ordinal > 0
"""

CHANGELOG_UPDATE_PAIRS = f"""
WITH {_LOG}
SELECT {COLUMNS},
       CASE WHEN count(*) FILTER (n > 0) OVER number = 1 AND count(*) FILTER (n < 0) OVER number = 1
            THEN CASE WHEN n > 0 THEN 'UPDATE_AFTER' ELSE 'UPDATE_BEFORE' END
            ELSE {_CHANGE_TYPE} END AS _change_type,
       ordinal AS _change_ordinal, snapshot_id AS _commit_snapshot_id
FROM {_copies("net")} WINDOW number AS (PARTITION BY ordinal, customer_number)
"""

NET_CHANGES_BETWEEN_TAGS = f"""
WITH {_LOG}
SELECT {COLUMNS}, {_CHANGE_TYPE} AS _change_type, abs(n) AS copies
FROM {_gained(_tag_ordinal("2024_01_01"), _tag_ordinal("2024_04_01"))}
"""

ROLLBACK_TO_TAG = f"""
WITH {_LOG},
balances AS (
    SELECT {COLUMNS}, sum(sign) AS balance,
           greatest(sum(if(ordinal <= {_tag_ordinal("2024_04_01")}, sign, 0)), 0) AS wanted
    FROM entries WHERE {_tag_ordinal("2024_04_01")} IS NOT NULL GROUP BY ALL),
restoring AS (SELECT *, (wanted - balance)::BIGINT AS n FROM balances WHERE wanted <> greatest(balance, 0))
SELECT {COLUMNS}, {_CHANGE_TYPE} AS _change_type, {_LATEST_ORDINAL} + 1 AS _change_ordinal FROM {_copies("restoring")}
"""

EXPIRE_OLD_VERSIONS = f"""
WITH {_LOG},
kept AS (
    SELECT ordinal, snapshot_id, lead(snapshot_id) OVER (ORDER BY ordinal) AS next_id
    FROM commits WHERE ordinal IN (SELECT ordinal FROM tags) OR ordinal > {_LATEST_ORDINAL} - 10),
held AS MATERIALIZED (FROM {_held("SELECT ordinal FROM kept")} JOIN kept USING (ordinal)),
gained AS (
    SELECT snapshot_id, {COLUMNS}, sum(n)::BIGINT AS n
    FROM (FROM held UNION ALL SELECT * REPLACE (next_id AS snapshot_id, -n AS n) FROM held)
    WHERE snapshot_id IS NOT NULL GROUP BY ALL)
SELECT snapshot_id, {_CHANGE_TYPE} AS change_type, {COLUMNS} FROM {_copies("gained")}
"""

LOG_INTEGRITY_CHECK = f"""
WITH {_LOG},
deletes AS (
    SELECT snapshot_id, ordinal, {COLUMNS}, count(*) AS n FROM entries WHERE sign = -1 GROUP BY ALL),
excess AS (
    SELECT snapshot_id,
           greatest(n - greatest((SELECT sum(sign) FROM entries e
                                  WHERE e.ordinal < d.ordinal AND {same("e", "d")}), 0), 0) AS n
    FROM deletes d),
writes AS (
    SELECT snapshot_id AS id, snapshot_id IN (SELECT snapshot_id FROM commits) AS committed
    FROM (SELECT snapshot_id FROM customer_log UNION SELECT snapshot_id FROM commits))
SELECT id AS snapshot_id, committed,
       (SELECT count(*) FROM customer_log WHERE snapshot_id = id) AS log_rows,
       CASE WHEN committed THEN (SELECT coalesce(sum(n), 0) FROM excess WHERE snapshot_id = id)::BIGINT
           END AS unmatched_deletes
FROM writes
"""

ERASE_CUSTOMERS_FROM_HISTORY = """
SELECT customer_number, request_count, count(snapshot_id) AS removed_rows,
       count(DISTINCT snapshot_id) AS touched_writes
FROM (SELECT customer_number, count(DISTINCT request_id) AS request_count
      FROM customer_requests WHERE kind = 'erase' AND customer_number IS NOT NULL GROUP BY ALL)
LEFT JOIN customer_log USING (customer_number) GROUP BY ALL
"""

INCREMENTAL_ENTITY_COUNTS = f"""
WITH {_LOG}
SELECT *, sum(net_change) OVER (PARTITION BY entity_id ORDER BY ordinal)::BIGINT AS running_count
FROM (SELECT snapshot_id, entity_id, ordinal, sum(sign)::BIGINT AS net_change
      FROM entries GROUP BY ALL HAVING sum(sign) <> 0)
"""
