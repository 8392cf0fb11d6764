"""DuckDB reference queries for the validation jobs."""

from snapledger.plans.common_sql import STATES, each, parse_iso_date

_PARSE_NUMBER = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]{{1,18}}') THEN try_cast({0} AS BIGINT) END"
_PARSE_DATE = parse_iso_date(
    "gs07_fecmodi", "[0-9]{4}(-[0-9]{2}-|[.][0-9]{2}[.])[0-9]{2}"
)
# Characters allowed in a portfolio indicator.
_INDICATOR = "[a-zA-Z0-9 !@#$%^&*()_+~]"


def typed_records_cte(source_table: str = "portfolio_records") -> str:
    """Build the ``typed`` CTE: portfolio records with parsed values and validation flags."""
    return f"""
typed AS (
    SELECT *, coalesce(0 <= just_number AND just_number <= company_code AND company_code <= 99999,
                       false) AS numbers_ok,
           coalesce(regexp_full_match(gs07_cartetip, '{_INDICATOR}{{1,2}}'), false) AS indicator_ok,
           coalesce(modification_date BETWEEN DATE '2011-01-02' AND DATE '2018-01-02'
                    AND modification_date <= delivery_date, true) AS date_ok
    FROM (SELECT *, {_PARSE_NUMBER.format("gs07_idempr")} AS company_code,
                 {_PARSE_NUMBER.format("gs07_idempr2")} AS just_number,
                 nullif(gs07_cartetip, '') AS portfolio_indicator, {_PARSE_DATE} AS modification_date
          FROM {source_table}))
"""


_UNPIVOTED = each(
    "SELECT record_id, snapshot_date, '{0}' AS field_name, {0} AS value FROM customer_snapshots",
    separator=" UNION ALL ",
)
_HAS_DUPLICATE_KEY = """count(*) FILTER (valid)
                     OVER (PARTITION BY delivery_date, company_code, portfolio_indicator) > 1"""

PORTFOLIO_TYPED_PARSE = f"""
WITH {typed_records_cte()}
SELECT record_id, delivery_date, company_code, just_number, portfolio_indicator, modification_date,
       coalesce(gs07_idempr <> '' AND company_code IS NULL, false)::INT
           + coalesce(gs07_idempr2 <> '' AND just_number IS NULL, false)::INT
           + coalesce(gs07_fecmodi <> '' AND modification_date IS NULL, false)::INT AS parse_errors
FROM typed
"""


def _violations_sql(rule_column: str, rules: list[tuple[str, object, str, str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT record_id, '{field}' AS field_name, {rule_id!r} AS {rule_column},
                   nullif({field}, '') AS raw_value, '{severity}' AS severity
            FROM typed WHERE {failure_condition}"""
        for field, rule_id, severity, failure_condition in rules
    )


_FIELD_RULES = [
    rule
    for field, parsed_column in (
        ("gs07_idempr", "company_code"),
        ("gs07_idempr2", "just_number"),
    )
    for rule in (
        (field, "nullable", "FATAL", f"coalesce({field}, '') = ''"),
        (field, "type", "FATAL", f"{field} <> '' AND {parsed_column} IS NULL"),
        (field, "minValue", "FATAL", f"{parsed_column} < 0"),
        (field, "maxValue", "ERROR", f"{parsed_column} > 99999"),
    )
] + [
    ("gs07_cartetip", "nullable", "ERROR", "portfolio_indicator IS NULL"),
    (
        "gs07_cartetip",
        "format",
        "ERROR",
        f"NOT regexp_full_match(gs07_cartetip, '{_INDICATOR}*')",
    ),
    ("gs07_cartetip", "length", "ERROR", "length(gs07_cartetip) > 2"),
    (
        "gs07_fecmodi",
        "format",
        "WARNING",
        "gs07_fecmodi <> '' AND modification_date IS NULL",
    ),
    ("gs07_fecmodi", "minValue", "ERROR", "modification_date < DATE '1999-08-14'"),
    ("gs07_fecmodi", "maxValue", "ERROR", "modification_date > delivery_date"),
]

PORTFOLIO_FIELD_VIOLATIONS = (
    f"WITH {typed_records_cte()} {_violations_sql('validation', _FIELD_RULES)}"
)

_COMPARISONS = [
    ("gs07_idempr", 1, "FATAL", "company_code < just_number"),
    ("gs07_idempr", 2, "FATAL", "company_code > 12300000"),
    ("gs07_fecmodi", 1, "ERROR", "modification_date < DATE '2011-01-02'"),
    ("gs07_fecmodi", 2, "ERROR", "modification_date > DATE '2018-01-02'"),
]

PORTFOLIO_CONSISTENCY_VIOLATIONS = (
    f"WITH {typed_records_cte()} {_violations_sql('check_no', _COMPARISONS)}"
)

PORTFOLIO_KEY_VIOLATIONS = f"""
WITH {typed_records_cte()}
SELECT delivery_date, company_code, portfolio_indicator, count(*) AS record_count,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM typed WHERE company_code IS NOT NULL AND portfolio_indicator IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

PORTFOLIO_DELIVERY_VERDICT = f"""
WITH {typed_records_cte()}
SELECT delivery_date, count(*) AS record_count, count(*) FILTER (NOT valid) AS invalid_records,
       count(*) FILTER (valid AND shares_key) AS duplicate_records,
       (invalid_records + duplicate_records) / record_count AS rejected_share,
       CASE WHEN rejected_share > 0.6 THEN 'failed'
            WHEN rejected_share > 0 THEN 'warning' ELSE 'passed' END AS verdict
FROM (SELECT *, numbers_ok AND indicator_ok AND date_ok AS valid, {_HAS_DUPLICATE_KEY} AS shares_key
      FROM typed)
GROUP BY delivery_date
"""

PORTFOLIO_COLUMN_METRICS = f"""
WITH {typed_records_cte()}
SELECT delivery_date, count(company_code) AS value_count, avg(company_code) AS mean_value,
       stddev_samp(company_code) AS stddev_value, min(company_code) AS min_value
FROM typed GROUP BY ROLLUP (delivery_date)
"""

PORTFOLIO_FILE_INGEST = f"""
WITH records AS (
    SELECT delivery_date, len(f) AS width,
           f[1] AS gs07_idempr, f[2] AS gs07_idempr2, f[3] AS gs07_cartetip, f[4] AS gs07_fecmodi
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM portfolio_lines WHERE line_text <> '')),
{typed_records_cte("records")}
SELECT delivery_date, company_code, just_number, portfolio_indicator, modification_date
FROM (SELECT *, width = 4 AND numbers_ok AND indicator_ok AND date_ok AS valid,
             valid AND NOT {_HAS_DUPLICATE_KEY} AS accepted
      FROM typed)
WINDOW delivery AS (PARTITION BY delivery_date)
QUALIFY accepted AND count(*) FILTER (NOT accepted) OVER delivery * 10 <= count(*) OVER delivery * 6
"""

SPEC_DRIVEN_VIOLATIONS = f"""
WITH rules AS MATERIALIZED (
    SELECT *, list_filter(formats, lambda f: try(regexp_full_match(field_name, f)) IS NOT NULL)
               AS patterns
    FROM field_specs),
failed AS (
    SELECT record_id, field_name, severity, validation_severities, unnest([
        CASE WHEN value IS NULL AND NOT is_nullable THEN 'nullable' END,
        CASE WHEN value < CASE min_value WHEN 'CurrentDate' THEN snapshot_date::VARCHAR
                                         ELSE min_value END THEN 'minValue' END,
        CASE WHEN value > CASE max_value WHEN 'CurrentDate' THEN snapshot_date::VARCHAR
                                         ELSE max_value END THEN 'maxValue' END,
        CASE WHEN NOT list_bool_or(list_transform(patterns, lambda f: regexp_full_match(value, f)))
             THEN 'format' END,
        CASE WHEN length(value) > max_length THEN 'length' END]) AS validation
    FROM ({_UNPIVOTED}) JOIN rules USING (field_name))
SELECT record_id, field_name, validation,
       upper(coalesce(
           list_filter(validation_severities,
                       lambda v: v.validation = failed.validation AND v.severity IS NOT NULL
           )[1].severity, severity, 'FATAL')) AS severity
FROM failed WHERE validation IS NOT NULL
"""

SPEC_CONSISTENCY_CHECKS = f"""
WITH cells AS MATERIALIZED ({_UNPIVOTED}),
pieces AS (
    SELECT field_name, generate_subscripts(parts, 1)::INT AS check_no, trim(unnest(parts), ' ') AS piece
    FROM (SELECT field_name, string_split(consistency_checks, ';') AS parts FROM field_specs)),
checks AS (
    SELECT *, regexp_extract(piece, '^(<=|>=|<>|<|>|=)') AS op,
           trim(substr(piece, length(op) + 1), ' ') AS operand
    FROM pieces
    WHERE op <> '' AND operand <> '' AND (operand[1] <> '$' OR operand IN ({each("'${0}'")}))),
compared AS (
    SELECT c.snapshot_date, k.field_name, check_no, op, c.value AS a,
           CASE WHEN operand[1] = '$' THEN other.value ELSE operand END AS b
    FROM checks k JOIN cells c ON c.field_name = k.field_name
    LEFT JOIN cells other ON other.record_id = c.record_id AND '$' || other.field_name = operand)
SELECT snapshot_date, field_name, check_no, count(*) FILTER (passes) AS passed_rows,
       count(*) FILTER (NOT passes) AS failed_rows, count(*) FILTER (passes IS NULL) AS skipped_rows
FROM (SELECT *, CASE op WHEN '<=' THEN a <= b WHEN '>=' THEN a >= b WHEN '<>' THEN a <> b
                        WHEN '<' THEN a < b WHEN '>' THEN a > b ELSE a = b END AS passes
      FROM compared)
GROUP BY ALL
"""

SPEC_MASKED_EXPORT = f"""
WITH {STATES},
counted AS MATERIALIZED (
    SELECT pos, snapshot_date, field_name, value, count(value) AS n
    FROM ({_UNPIVOTED}) JOIN days USING (snapshot_date) GROUP BY ALL)
SELECT c.snapshot_date, c.field_name, coalesce(target_name, c.field_name) AS export_name,
       coalesce(lower(anonymization_strategy) = 'random', false) AS masked,
       sum(c.n)::BIGINT AS filled_values, count(c.value) AS distinct_values,
       count(c.value) FILTER (earlier.n IS NULL) AS new_values
FROM counted c JOIN field_specs s ON s.field_name = c.field_name AND is_excluded IS NOT true
LEFT JOIN counted earlier
    ON earlier.pos = c.pos - 1 AND earlier.field_name = c.field_name AND earlier.value = c.value
GROUP BY ALL
"""

PORTFOLIO_CONFIDENTIALITY_REGISTER = f"""
WITH {typed_records_cte()},
cells AS (
    SELECT delivery_date,
           unnest(['record_id', 'delivery_date', 'company_code', 'just_number', 'portfolio_indicator',
                   'modification_date']) AS column_name,
           unnest([3, 3, 4, 4, 4, 4]) AS confidentiality_level,
           unnest([record_id::VARCHAR, delivery_date::VARCHAR,
                   if(company_code BETWEEN 0 AND 99999, company_code::VARCHAR, NULL),
                   if(just_number BETWEEN 0 AND 99999, just_number::VARCHAR, NULL),
                   portfolio_indicator, modification_date::VARCHAR]) AS value
    FROM typed)
SELECT delivery_date, column_name, 3 AS table_level, confidentiality_level,
       column_name IN ('company_code', 'just_number') AS anonymised,
       count(value) AS filled_values, count(DISTINCT value) AS distinct_values
FROM cells GROUP BY ALL
"""
