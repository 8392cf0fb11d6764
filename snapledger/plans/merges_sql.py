"""DuckDB reference queries for the merge jobs."""

from snapledger.layout import CUSTOMER
from snapledger.plans.common_sql import (
    CHANGES,
    COLUMNS,
    STATES,
    each,
    differs_ignoring_nulls,
    customer_select_list,
    same,
)

MERGE_UPSERT = f"""
WITH {CHANGES}
SELECT {each("CASE WHEN c.cdc = 'U' THEN c.{0} ELSE m.{0} END AS {0}")}
FROM customer_master m LEFT JOIN last_changes c ON m.customer_number = c.customer_number
UNION ALL
SELECT {COLUMNS} FROM last_changes ANTI JOIN customer_master USING (customer_number) WHERE cdc = 'I'
"""

DELETE_FLAGGED_CUSTOMERS = """
FROM customer_master ANTI JOIN (FROM customer_deltas WHERE cdc = 'D') USING (customer_number)
"""

MERGE_WRITTEN_CHANGE_LOG = f"""
WITH {STATES}, state AS (SELECT {COLUMNS} FROM states WHERE pos = 0),
updated AS (
    SELECT DISTINCT customer_number FROM customer_master m JOIN state s USING (customer_number)
    WHERE {differs_ignoring_nulls("m", "s")})
SELECT s.* FROM customer_master JOIN state s USING (customer_number) JOIN updated USING (customer_number)
UNION ALL
FROM customer_master SEMI JOIN state USING (customer_number) ANTI JOIN updated USING (customer_number)
UNION ALL FROM customer_master WHERE customer_number IS NULL
UNION ALL FROM state ANTI JOIN customer_master USING (customer_number)
"""

MERGE_SYNC_SCOPED = f"""
WITH {STATES}, source AS (FROM states WHERE pos = 0 AND country_code = 'DE')
SELECT {each("CASE WHEN s.pos IS NULL THEN m.{0} ELSE s.{0} END AS {0}")},
       CASE WHEN s.pos IS NULL AND m.country_code = 'DE' THEN 'deleted'
            WHEN s.pos IS NULL OR {same("m", "s")} THEN 'kept' ELSE 'updated' END AS action
FROM customer_master m LEFT JOIN source s ON m.customer_number = s.customer_number
UNION ALL
SELECT {COLUMNS}, 'inserted' FROM source ANTI JOIN customer_master USING (customer_number)
"""

APPLY_CHANGE_RECORDS = f"""
WITH {CHANGES}
SELECT {COLUMNS}, change_id FROM last_changes WHERE cdc <> 'D'
UNION ALL
SELECT *, NULL FROM customer_master ANTI JOIN changes USING (customer_number)
"""

COMPACT_CHANGE_RECORDS = f"""
WITH {CHANGES}
SELECT {customer_select_list("customer_number", "CASE WHEN c.cdc <> 'D' THEN c.{0} END")},
       CASE WHEN c.cdc = 'D' THEN 'D' WHEN first_cdc = 'I' THEN 'I' ELSE 'U' END AS cdc, change_count
FROM last_changes c
JOIN (SELECT customer_number, first(cdc ORDER BY changed_at, change_id) AS first_cdc,
             count(*) AS change_count
      FROM changes GROUP BY ALL) USING (customer_number)
WHERE NOT (first_cdc = 'I' AND c.cdc = 'D')
"""

MERGE_CARDINALITY_CHECK = f"""
WITH {CHANGES},
batches AS (
    SELECT sent_at::DATE AS batch_date, customer_number, count(*) AS change_count,
           count(*) FILTER (cdc = 'I') AS insert_count
    FROM changes GROUP BY ALL HAVING count(*) > 1),
counted AS (
    SELECT *, (SELECT count(*) FROM customer_master m WHERE m.customer_number = b.customer_number)
               AS stored_rows
    FROM batches b)
SELECT *, CASE WHEN stored_rows > 0 THEN 'ambiguous_match'
               WHEN insert_count > 1 THEN 'double_insert' ELSE 'none' END AS problem
FROM counted
"""

DAILY_MERGE_REPLAY = f"""
WITH RECURSIVE {CHANGES},
used AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY customer_number ORDER BY batch_date) AS step
    FROM (SELECT sent_at::DATE AS batch_date, customer_number,
                 last(cdc ORDER BY changed_at, change_id) AS cdc
          FROM changes GROUP BY ALL)),
played AS (
    SELECT customer_number, 0::BIGINT AS step, 0::BIGINT AS held_before,
           (SELECT count(*) FROM customer_master m WHERE m.customer_number = u.customer_number) AS held
    FROM used u WHERE u.step = 1
    UNION ALL
    SELECT u.customer_number, u.step, p.held,
           CASE u.cdc WHEN 'D' THEN 0 WHEN 'I' THEN greatest(p.held, 1) ELSE p.held END
    FROM played p JOIN used u ON u.customer_number = p.customer_number AND u.step = p.step + 1),
per_day AS (
    SELECT batch_date, count(*) FILTER (held > held_before) AS inserted,
           sum(CASE cdc WHEN 'U' THEN held_before ELSE 0 END)::BIGINT AS updated,
           sum(CASE cdc WHEN 'D' THEN held_before ELSE 0 END)::BIGINT AS deleted,
           count(*) FILTER ((cdc = 'I') = (held_before > 0)) AS ignored
    FROM played JOIN used USING (customer_number, step) GROUP BY ALL)
SELECT *, ((SELECT count(*) FROM customer_master)
           + sum(inserted - deleted) OVER (ORDER BY batch_date))::BIGINT AS table_rows
FROM per_day
"""

_LAST_NON_NULL = (
    "last({0} ORDER BY changed_at, change_id) FILTER ({0} IS NOT NULL) AS {0}"
)

SPARSE_UPDATE_MERGE = f"""
SELECT {each("coalesce(u.{0}, m.{0}) AS {0}")}
FROM customer_master m
LEFT JOIN (SELECT customer_number, {each(_LAST_NON_NULL, CUSTOMER.attributes)}
           FROM customer_deltas WHERE cdc = 'U' GROUP BY customer_number) u
    ON m.customer_number = u.customer_number
"""

_CONFLICT_CONDITION = each(
    """(b.{0} IS DISTINCT FROM l.{0} AND b.{0} IS DISTINCT FROM r.{0}
        AND l.{0} IS DISTINCT FROM r.{0})""",
    separator=" OR ",
)
_MERGED = """CASE WHEN outcome = 'conflict' THEN NULL
                  WHEN outcome = 'remote' THEN r.{0}
                  WHEN outcome = 'merged' AND l.{0} IS NOT DISTINCT FROM b.{0} THEN r.{0}
                  ELSE l.{0} END"""

THREE_WAY_MERGE = f"""
WITH {STATES}, {CHANGES},
base AS (SELECT DISTINCT * FROM customer_master WHERE customer_number IS NOT NULL),
local AS (
    SELECT {COLUMNS} FROM last_changes WHERE cdc <> 'D'
    UNION ALL FROM base ANTI JOIN changes USING (customer_number)),
remote AS (SELECT {COLUMNS} FROM states WHERE pos = 0),
numbers AS (
    SELECT customer_number AS number FROM (FROM base UNION FROM local UNION FROM remote)
    EXCEPT SELECT customer_number FROM base GROUP BY ALL HAVING count(*) > 1),
sides AS (
    SELECT number, struct_pack({each("{0} := b.{0}")}) AS b,
           struct_pack({each("{0} := l.{0}")}) AS l, struct_pack({each("{0} := r.{0}")}) AS r
    FROM numbers LEFT JOIN base b ON b.customer_number = number
    LEFT JOIN local l ON l.customer_number = number
    LEFT JOIN remote r ON r.customer_number = number),
assessed AS (
    SELECT *, CASE WHEN {same("b", "r")} THEN 'local' WHEN {same("b", "l")} THEN 'remote'
                   WHEN {same("l", "r")} THEN 'agreed'
                   WHEN b.customer_number || l.customer_number || r.customer_number IS NOT NULL
                        AND NOT ({_CONFLICT_CONDITION}) THEN 'merged'
                   ELSE 'conflict' END AS outcome
    FROM sides WHERE NOT ({same("b", "l")} AND {same("b", "r")}))
SELECT {customer_select_list("number", _MERGED)}, outcome FROM assessed
"""
