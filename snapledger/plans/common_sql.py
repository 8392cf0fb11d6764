"""SQL fragments shared by the jobs' DuckDB reference queries.

The queries compute each result directly, using full snapshot joins and recursion over dates.
They share no logic with the Spark code that the tests compare them against.
"""

from __future__ import annotations

from collections.abc import Sequence

from snapledger.layout import CUSTOMER


def each(
    template: str, columns: Sequence[str] = CUSTOMER.columns, separator: str = ", "
) -> str:
    """Format the template for each column, with ``{0}`` as the column name, and join the results."""
    return separator.join(template.format(name) for name in columns)


def same(left: str, right: str, columns: Sequence[str] = CUSTOMER.columns) -> str:
    return (
        "("
        + each(f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", columns, " AND ")
        + ")"
    )


def differs_ignoring_nulls(left: str, right: str) -> str:
    return (
        "coalesce("
        + each(f"{left}.{{0}} <> {right}.{{0}}", separator=" OR ")
        + ", false)"
    )


def changed_column_names(left: str, right: str) -> str:
    case_template = (
        f"CASE WHEN {left}.{{0}} IS DISTINCT FROM {right}.{{0}} THEN '{{0}}' END"
    )
    return f"concat_ws(',', {each(case_template)})"


def customer_select_list(key_expr: str, attribute_template: str) -> str:
    """Build a select list of the twelve customer columns from a key expression and an attribute template."""
    return ", ".join(
        f"{key_expr if name == 'customer_number' else attribute_template.format(name)} AS {name}"
        for name in CUSTOMER.columns
    )


def parse_iso_date(expr: str, pattern: str = "[0-9]{4}-[0-9]{2}-[0-9]{2}") -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
                    THEN try_cast(replace({expr}, '.', '-') AS DATE) END"""


COLUMNS = each("{0}")

STATES = f"""
days AS (
    SELECT snapshot_date, (row_number() OVER (ORDER BY snapshot_date) - 1)::INT AS pos,
           strftime(snapshot_date, '%Y_%m_%d') AS tag_name
    FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)),
states AS MATERIALIZED (
    SELECT pos, snapshot_date, {COLUMNS}
    FROM customer_snapshots JOIN days USING (snapshot_date)
    WHERE customer_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pos, customer_number ORDER BY record_id DESC) = 1)
"""

LAST_POSITION = "(SELECT max(pos) FROM days)"

PAIRS = f"""{STATES},
pairs AS MATERIALIZED (
    SELECT d.pos, d.snapshot_date, d.tag_name,
           coalesce(n.customer_number, o.customer_number) AS number,
           struct_pack({each("{0} := o.{0}")}) AS old, struct_pack({each("{0} := n.{0}")}) AS new,
           CASE WHEN n.pos IS NULL THEN 'D' WHEN o.pos IS NULL THEN 'I'
                WHEN NOT {same("o", "n")} THEN 'U' END AS cdc
    FROM states o FULL JOIN states n ON o.customer_number = n.customer_number AND o.pos + 1 = n.pos
    JOIN days d ON d.pos = coalesce(n.pos, o.pos + 1))
"""

CHANGES = """
changes AS (
    SELECT DISTINCT * FROM customer_deltas
    WHERE customer_number IS NOT NULL AND cdc IN ('I', 'U', 'D')),
last_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_number ORDER BY changed_at DESC, change_id DESC) = 1)
"""

LINES = f"""
lines AS (
    SELECT *, string_split(text, '|') AS fields
    FROM (SELECT *, regexp_replace(line_text, '\\r\\z', '') AS text FROM customer_lines)),
file_rows AS (
    SELECT file_date, file_name,
           {", ".join(f"nullif(fields[{i}], '') AS {name}" for i, name in enumerate(CUSTOMER.columns, 1))}
    FROM lines WHERE line_no <> 1 AND trim(text, ' ') <> '')
"""


def loaded(
    initial: str = "SELECT * FROM customer_master WHERE false", held: str = "false"
) -> str:
    """Build the ``loaded`` CTE: the stored rows after loading each snapshot with non-null-safe comparison."""
    should_upsert = f"NOT ({held}) AND (t.customer_number IS NULL OR {differs_ignoring_nulls('t', 's')})"
    return f"""
loaded_with_clock AS (
    SELECT * FROM (
        SELECT -1 AS pos, {COLUMNS} FROM ({initial}) WHERE customer_number IS NOT NULL
        UNION ALL BY NAME SELECT -1 AS pos)
    UNION ALL
    SELECT s.pos, {each(f"CASE WHEN {should_upsert} THEN s.{{0}} ELSE t.{{0}} END")}
    FROM (SELECT * FROM states UNION ALL BY NAME SELECT pos FROM days) s
    LEFT JOIN loaded_with_clock t USING (customer_number)
    WHERE s.pos = (SELECT max(pos) + 1 FROM loaded_with_clock)),
loaded AS MATERIALIZED (SELECT * FROM loaded_with_clock WHERE customer_number IS NOT NULL)
"""
