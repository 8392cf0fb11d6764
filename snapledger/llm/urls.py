"""URL allow/block classification by host and path rules, using a sort-merge range join in Spark SQL.

Reversing a host's labels and appending a dot to each turns ``blog.example.org`` into the key
``org.example.blog.``, so matching a host or its subdomains becomes a prefix match. Keys sharing a
prefix form an interval, and these intervals nest. Rules and URLs are sorted together and matched in
one sweep with a stack of open intervals: first by host, then by path within each matching host.
The rules are never broadcast or collected, so the rule table can be as large as the URL table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snapledger.functions.sql import literal
from snapledger.functions.text import ascii_lower
from snapledger.llm import documents as docs
from snapledger.llm.staging import StagingArea, persist_table
from snapledger.operators.skew import join_lookup, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_AUTHORITY_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RANGES_PER_TASK = 4
_MAX_RANGES = 8192
_SAMPLED_KEYS_PER_RANGE = 16
_SWEEP_WINDOW = (
    "OVER (PARTITION BY range ORDER BY key, step = 0, step ROWS UNBOUNDED PRECEDING)"
)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule (``host``, ``path``, ``verdict``).

    A URL's host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and is ASCII-lowercased.
    Its path is the remainder, up to ``?`` or ``#``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's. Ties go to the rule with the longer host, then to ``block``.

    Returns every row with ``host``, ``path``, ``rule`` (the matched rule's host and path, or null) and
    ``verdict`` (the rule's verdict, or ``default``). These overwrite existing columns of the same name;
    all other columns pass through.

    A URL that is null or lacks ``://`` gets an empty host and path, and no rule. Duplicate rows are
    preserved. A rule without a path matches every path; one without a host or verdict is ignored.
    """
    url_parts = [
        f"regexp_extract(coalesce(url, ''), '{_AUTHORITY_PATH_PATTERN}', {group})"
        for group in (1, 2)
    ]
    parsed = pages.selectExpr(
        "struct(*) AS document",
        f"{ascii_lower(url_parts[0])} AS host",
        f"{url_parts[1]} AS path",
    )
    with StagingArea(pages.sparkSession) as staging:
        targets = staging.write(parsed.select("host", "path").distinct(), "targets")
        best_rules = persist_table(
            _match_best_rules(
                targets, staging.write(_normalize_rules(rules), "rules"), staging
            ),
            "url_rules",
        )
    return docs.unwrap_documents(
        join_lookup(parsed, best_rules, ["host", "path"]),
        {
            "host": "host",
            "path": "path",
            "rule": "rule.text",
            "verdict": f"coalesce(rule.verdict, {literal(default)})",
        },
    )


def _host_key_expr(host: str) -> str:
    return f"concat(array_join(reverse(split({host}, '[.]')), '.'), '.')"


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate to one ``rule`` per ``host_key`` and ``path``, as a struct that sorts by precedence.

    Rules whose host or path contains one of its terminating delimiters can never match and are dropped.
    """
    return (
        rules.selectExpr(
            f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
        )
        .filter(
            "host <> '' AND host NOT RLIKE '[/?#]' AND path NOT RLIKE '[?#]' AND verdict IS NOT NULL"
        )
        .groupBy("host", "path")
        .agg(expr("max(verdict) AS verdict"))
        .selectExpr(
            f"{_host_key_expr('host')} AS host_key",
            "path",
            """struct(length(host || path) AS length, length(host) AS host_length,
                      host || path AS text, verdict) AS rule""",
        )
    )


def _match_best_rules(
    targets: DataFrame, rules: DataFrame, staging: StagingArea
) -> DataFrame:
    """Return the highest-precedence ``rule`` for each ``host`` and ``path`` that has a match.

    Join keys are salted with ``#`` and a hash so that a skewed host or path is spread across many
    ranges. Rules never contain ``#``, so the salt does not affect matching.
    """
    salt = "'#', xxhash64(host, path)"
    host_matches = _join_on_prefix(
        targets.selectExpr(
            "host", "path", f"concat({_host_key_expr('host')}, {salt}) AS key"
        ),
        rules.selectExpr("host_key AS prefix", "host_key AS value").distinct(),
    )
    candidates = staging.write(
        host_matches.selectExpr("host", "path", "explode(stack) AS host_key"), "hosted"
    )
    path_matches = _join_on_prefix(
        candidates.selectExpr(
            "host", "path", f"concat(host_key, '?', path, {salt}) AS key"
        ),
        rules.selectExpr("concat(host_key, '?', path) AS prefix", "rule AS value"),
    )
    return path_matches.groupBy("host", "path").agg(
        expr("max(element_at(stack, -1)) AS rule")
    )


def _join_on_prefix(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the points whose ``key`` starts with a ``prefix``, with the matching prefixes' values in ``stack``.

    Each prefix opens an interval with ``step`` 1 and closes it with -1. The running sum is the stack
    height, and each level holds the interval most recently opened at that height. The key space is
    range-partitioned and swept in parallel, with each interval replicated to every range it overlaps.
    """
    points = points.withColumn("key", expr("CAST(key AS BINARY)"))
    # Byte FF never occurs in UTF-8, so appending it gives an upper bound for all keys with the prefix.
    intervals = prefixes.selectExpr(
        "CAST(prefix AS BINARY) AS low", "concat(low, X'FF') AS high", "value"
    )
    bounds = _sample_range_bounds(points.select("key").union(intervals.select("low")))
    endpoints = intervals.selectExpr(
        "*",
        f"explode(sequence({_range_index_expr('low', bounds)}, {_range_index_expr('high', bounds)})) AS range",
    ).selectExpr("range", "value", "stack(2, low, 1, high, -1) AS (key, step)")
    height_expr = f"CAST(sum(step) {_SWEEP_WINDOW} AS INT) AS height"
    max_height = endpoints.selectExpr(height_expr).agg(F.max("height")).first()[0] or 1
    level_exprs = (
        f"last(IF(step = 1 AND height = {level + 1}, value, NULL), true) {_SWEEP_WINDOW}"
        for level in range(max_height)
    )
    return (
        points.selectExpr(
            "*", f"{_range_index_expr('key', bounds)} AS range", "0 AS step"
        )
        .unionByName(endpoints, allowMissingColumns=True)
        .selectExpr("*", height_expr)
        .selectExpr("*", f"slice(array({', '.join(level_exprs)}), 1, height) AS stack")
        .filter("step = 0 AND height > 0")
        .select(*points.columns, "stack")
    )


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    """Estimate boundaries that split the keys into roughly equal ranges, using a bounded sample."""
    num_ranges = min(
        get_shuffle_partitions(keys.sparkSession) * _RANGES_PER_TASK, _MAX_RANGES
    )
    sample = docs.bounded_sample(
        keys, "key", num_ranges * _SAMPLED_KEYS_PER_RANGE
    ).collect()
    return sorted({bytes(key) for (key,) in sample})[::_SAMPLED_KEYS_PER_RANGE] or [b""]


def _range_index_expr(key: str, bounds: list[bytes]) -> str:
    """Build a SQL expression that counts the sorted bounds less than or equal to ``key`` by binary search."""
    bound_literals = ", ".join(f"X'{bound.hex()}'" for bound in bounds)
    strides = ", ".join(
        str(2**power) for power in reversed(range(len(bounds).bit_length()))
    )
    return f"""aggregate(array({strides}), 0, (passed, stride) ->
        IF(get(array({bound_literals}), passed + stride - 1) <= {key}, passed + stride, passed))"""
