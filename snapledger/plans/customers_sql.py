"""DuckDB reference queries for the customer history jobs."""

from snapledger.layout import CUSTOMER
from snapledger.plans.common_sql import (
    LAST_POSITION,
    PAIRS,
    STATES,
    changed_column_names,
    each,
    customer_select_list,
    same,
)

VALIDITY_INTERVAL_HISTORY = f"""
WITH {PAIRS},
runs AS (
    SELECT *, (SELECT min(snapshot_date) FROM pairs later
               WHERE later.number = p.number AND later.pos > p.pos AND later.cdc IS NOT NULL) AS ended
    FROM pairs p WHERE cdc IN ('I', 'U'))
SELECT {customer_select_list("number", "new.{0}")}, snapshot_date::VARCHAR AS known_from,
       coalesce(ended::VARCHAR, '9999-12-31') AS known_to, ended IS NULL AS is_current,
       row_number() OVER (PARTITION BY number ORDER BY pos)::INT AS version_no
FROM runs
"""

_LAST_CHANGED_TEMPLATE = "max(snapshot_date) FILTER (cdc = 'I' OR old.{0} IS DISTINCT FROM new.{0}) AS {0}_since"

COLUMN_LAST_CHANGED = f"""
WITH {PAIRS}
SELECT number AS customer_number, {each(_LAST_CHANGED_TEMPLATE, CUSTOMER.attributes)}
FROM pairs WHERE number IN (SELECT customer_number FROM states WHERE pos = {LAST_POSITION}) GROUP BY number
"""

REVERTED_CHANGES = f"""
WITH {STATES}
SELECT a.customer_number, b.snapshot_date AS changed_on, c.snapshot_date AS reverted_on,
       {changed_column_names("a", "b")} AS reverted_columns
FROM states a
JOIN states b ON b.customer_number = a.customer_number AND b.pos = a.pos + 1
JOIN states c ON c.customer_number = a.customer_number AND c.pos = a.pos + 2
WHERE {same("a", "c")} AND NOT {same("a", "b")}
"""

RETURNING_CUSTOMERS = f"""
WITH {PAIRS}
SELECT back.number AS customer_number, gone.snapshot_date AS deleted_on,
       back.snapshot_date AS returned_on, back.pos - gone.pos AS missed_snapshots,
       {same("gone.old", "back.new")} AS unchanged
FROM pairs gone JOIN pairs back ON back.number = gone.number AND back.pos > gone.pos
WHERE gone.cdc = 'D' AND back.cdc = 'I'
QUALIFY row_number() OVER (PARTITION BY gone.number, gone.pos ORDER BY back.pos) = 1
"""

MOST_CHANGED_CUSTOMERS = f"""
WITH {PAIRS}
SELECT entity_id,
       row_number() OVER (PARTITION BY entity_id ORDER BY update_count DESC, customer_number)::INT
           AS place,
       customer_number, update_count
FROM states JOIN (SELECT number, count(*)::INT AS update_count FROM pairs WHERE cdc = 'U' GROUP BY ALL)
    ON number = customer_number
WHERE pos = {LAST_POSITION} QUALIFY place <= 10
"""

ENTITY_MOVEMENT_BALANCE = f"""
WITH {PAIRS},
sides AS (
    SELECT *, old.entity_id AS entity_id, true AS earlier FROM pairs WHERE cdc IS DISTINCT FROM 'I'
    UNION ALL SELECT *, new.entity_id, false FROM pairs WHERE cdc IS DISTINCT FROM 'D')
SELECT snapshot_date, entity_id, count(*) FILTER (earlier) AS opening,
       count(*) FILTER (cdc = 'I') AS inserted, count(*) FILTER (moved AND NOT earlier) AS moved_in,
       count(*) FILTER (moved AND earlier) AS moved_out, count(*) FILTER (cdc = 'D') AS deleted,
       count(*) FILTER (NOT earlier) AS closing
FROM (SELECT *, cdc = 'U' AND old.entity_id IS DISTINCT FROM new.entity_id AS moved FROM sides)
GROUP BY ALL
"""

ENTITY_TRANSFER_MATRIX = f"""
WITH {PAIRS},
moves AS (
    SELECT pos, snapshot_date, old.entity_id AS from_entity, new.entity_id AS to_entity,
           count(*) AS customers
    FROM pairs WHERE cdc = 'U' AND old.entity_id IS DISTINCT FROM new.entity_id GROUP BY ALL)
SELECT * EXCLUDE (pos),
       customers / (SELECT count(*) FROM states s
                    WHERE s.pos = m.pos - 1 AND s.entity_id IS NOT DISTINCT FROM from_entity) AS share
FROM moves m
"""

COHORT_RETENTION = f"""
WITH {STATES},
firsts AS (FROM states QUALIFY row_number() OVER (PARTITION BY customer_number ORDER BY pos) = 1)
SELECT f.snapshot_date AS cohort_date, d.snapshot_date, count(*) AS cohort_size,
       count(s.pos) AS present, count(*) FILTER ({same("f", "s")}) AS unchanged,
       count(s.pos) / count(*) AS retention
FROM firsts f JOIN days d ON d.pos >= f.pos
LEFT JOIN states s ON s.pos = d.pos AND s.customer_number = f.customer_number
GROUP BY ALL
"""

VALID_AS_KNOWN_COUNTS = f"""
WITH {STATES},
valid AS MATERIALIZED (
    SELECT d.snapshot_date AS valid_on, s.snapshot_date AS known_on, customer_number
    FROM states s, days d
    WHERE coalesce(valid_from_date <= d.snapshot_date::VARCHAR, true)
      AND coalesce(d.snapshot_date::VARCHAR <= valid_to_date, true)),
reported AS (
    SELECT valid_on, snapshot_date AS known_on, customer_number
    FROM valid, days WHERE valid.known_on = valid_on),
compared AS (
    SELECT valid_on, known_on, v.customer_number AS now, r.customer_number AS reported
    FROM valid v FULL JOIN reported r USING (valid_on, known_on, customer_number))
SELECT a.snapshot_date AS valid_on, b.snapshot_date AS known_on, count(now) AS customers,
       count(now) FILTER (reported IS NULL) AS added, count(reported) FILTER (now IS NULL) AS dropped
FROM days a JOIN days b ON true
LEFT JOIN compared c ON c.valid_on = a.snapshot_date AND c.known_on = b.snapshot_date
GROUP BY ALL
"""

RENUMBERING_CHAINS = f"""
WITH RECURSIVE {PAIRS},
links AS MATERIALIZED (
    SELECT snapshot_date, min(number) FILTER (cdc = 'D') AS old_number,
           min(number) FILTER (cdc = 'I') AS new_number
    FROM (SELECT *, CASE cdc WHEN 'D' THEN old ELSE new END AS person FROM pairs WHERE cdc <> 'U')
    WHERE person.last_name || person.first_name || person.birth_date IS NOT NULL
    GROUP BY snapshot_date, person.last_name, person.first_name, person.birth_date
    HAVING count(*) FILTER (cdc = 'D') = 1 AND count(*) FILTER (cdc = 'I') = 1),
chains AS (
    SELECT *, snapshot_date AS reached_on, new_number AS final_number, 1 AS hops FROM links
    UNION ALL
    SELECT c.snapshot_date, c.old_number, c.new_number, min(l.snapshot_date),
           arg_min(l.new_number, l.snapshot_date), c.hops + 1
    FROM chains c JOIN links l ON l.old_number = c.final_number AND l.snapshot_date > c.reached_on
    GROUP BY c.snapshot_date, c.old_number, c.new_number, c.hops)
SELECT * EXCLUDE (reached_on) FROM chains
QUALIFY row_number() OVER (PARTITION BY snapshot_date, old_number ORDER BY hops DESC) = 1
"""

REFORMATTED_NUMBERS = f"""
WITH {PAIRS}
SELECT snapshot_date, min(number) FILTER (cdc = 'D') AS old_number,
       min(number) FILTER (cdc = 'I') AS new_number
FROM pairs GROUP BY snapshot_date, ltrim(trim(number, ' '), '0')
HAVING count(*) FILTER (cdc = 'D') = 1 AND count(*) FILTER (cdc = 'I') = 1
"""

_NORMALIZE_TEMPLATE = (
    "nullif(lower(replace(trim({0}, ' '), chr(304), 'i' || chr(775))), '') AS {0}"
)

SAME_PERSON_GROUPS = f"""
WITH RECURSIVE people AS MATERIALIZED (
    SELECT DISTINCT customer_number, {each(_NORMALIZE_TEMPLATE, CUSTOMER.attributes)}
    FROM customer_snapshots WHERE customer_number <> '0000000000'),
links AS MATERIALIZED (
    SELECT a.customer_number AS one, b.customer_number AS other
    FROM people a JOIN people b USING (first_name, birth_date, last_name)
    UNION
    SELECT a.customer_number, b.customer_number
    FROM people a JOIN people b USING (first_name, birth_date, postal_code, street)),
reached AS (
    SELECT DISTINCT customer_number, customer_number AS number FROM people
    UNION
    SELECT customer_number, other FROM reached JOIN links ON one = number)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_number, min(number) AS group_id FROM reached GROUP BY ALL)
"""
