"""DuckDB reference queries for the schema evolution jobs."""

_VERSIONS = r"""
lines AS (SELECT *, regexp_replace(line_text, '\r\z', '') AS text FROM evolving_lines),
headers AS (
    SELECT file_date, file_name,
           [trim(name, ' ') FOR name IN string_split(translate(
               regexp_replace(arg_min(text, line_id) FILTER (line_no = 1), '^\x{FEFF}', ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '|')] AS names
    FROM lines GROUP BY file_date, file_name),
days AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS pos FROM headers GROUP BY file_date
    HAVING bool_and(coalesce(list_contains(names, 'customer_number'), false))),
shown AS (
    FROM (SELECT DISTINCT pos, unnest(names) AS column_name FROM headers JOIN days USING (file_date))
    WHERE column_name NOT IN ('', 'customer_number')),
states AS MATERIALIZED (
    SELECT pos, names, string_split(text, '|') AS fields,
           nullif(fields[list_position(names, 'customer_number')], '') AS customer_number
    FROM lines JOIN headers USING (file_date, file_name) JOIN days USING (file_date)
    WHERE line_no <> 1 AND customer_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pos, customer_number ORDER BY line_id DESC) = 1),
cells AS MATERIALIZED (
    SELECT pos, customer_number, column_name, nullif(fields[list_position(names, column_name)], '') AS value
    FROM states JOIN shown USING (pos))
"""

SCHEMA_EVOLUTION_LOAD = f"""
WITH {_VERSIONS},
updated AS (
    SELECT DISTINCT pos, customer_number, 'U' AS code
    FROM cells n LEFT JOIN (SELECT * REPLACE (pos + 1 AS pos) FROM cells) o USING (pos, customer_number, column_name)
    WHERE n.value IS DISTINCT FROM o.value)
SELECT strftime(file_date, '%Y_%m_%d') AS tag_name, customer_number, column_name, value,
       if(stayed, code, 'I') AS cdc
FROM (SELECT s.pos, customer_number, column_name FROM states s, shown WHERE shown.pos = (SELECT max(pos) FROM days))
JOIN days USING (pos)
LEFT JOIN cells USING (pos, customer_number, column_name)
LEFT JOIN updated USING (pos, customer_number)
LEFT JOIN (SELECT pos + 1 AS pos, customer_number, true AS stayed FROM states) USING (pos, customer_number)
"""

SCHEMA_CHANGE_IMPACT = f"""
WITH {_VERSIONS},
earlier AS (SELECT pos + 1 AS pos, column_name FROM shown),
changes AS (
    SELECT *, 'added' AS change, pos AS having_it FROM (FROM shown EXCEPT FROM earlier) WHERE pos > 1
    UNION ALL SELECT *, 'dropped', pos - 1 FROM (FROM earlier EXCEPT FROM shown)),
moved AS MATERIALIZED (
    SELECT x.pos, x.column_name, change, customer_number, value
    FROM changes x JOIN cells c ON c.pos = having_it AND c.column_name = x.column_name WHERE value IS NOT NULL),
best AS (
    SELECT pos, a.column_name, b.column_name AS counterpart, count(*) AS matches
    FROM moved a JOIN moved b USING (pos, customer_number, value) WHERE a.change <> b.change GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY pos, a.column_name ORDER BY matches DESC, counterpart) = 1)
SELECT file_date, column_name, change, coalesce(filled, 0) AS filled_values, counterpart,
       coalesce(matches, 0) AS matching_values
FROM changes JOIN days USING (pos)
LEFT JOIN (SELECT pos, column_name, count(*) AS filled FROM moved GROUP BY ALL) USING (pos, column_name)
LEFT JOIN best USING (pos, column_name)
"""
