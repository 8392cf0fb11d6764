"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT = _LOWER.format("coalesce(text, '')")
_SPACED = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC}) AS words
    FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC}) AS words, least(len(words), 10) AS size
    FROM benchmark),
wanted AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0),
windows AS (
    SELECT row_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM wanted)),
hit_words AS (
    SELECT row_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM windows JOIN wanted USING (phrase, size)),
found AS (
    SELECT row_id, count(DISTINCT word) AS hits, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_id)
"""

DOCUMENT_PERPLEXITIES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all({_LOWER_TEXT}, {_SPACED}) AS words
    FROM documents),
words AS (SELECT row_id, unnest(words) AS c, unnest(range(len(words))) AS place FROM texts),
trigrams AS (
    SELECT *, lag(c, 2) OVER text AS a, lag(c) OVER text AS b
    FROM words WINDOW text AS (PARTITION BY row_id ORDER BY place)),
counted AS (
    SELECT *, count(*) OVER () AS total, count(*) OVER (PARTITION BY c) - 1 AS n_c,
           if(b IS NULL, 0, count(*) OVER (PARTITION BY b, c) - 1) AS n_bc,
           if(a IS NULL, 0, count(*) OVER (PARTITION BY a, b, c) - 1) AS n_abc
    FROM trigrams),
scored AS (
    SELECT row_id, n_c = 0 AS unseen,
           least(place + 1, 3) - (n_c > 0)::INT - (n_bc > 0)::INT - (n_abc > 0)::INT AS backoffs,
           CASE WHEN n_abc > 0 THEN n_abc / lag(n_bc) OVER text
                WHEN n_bc > 0 THEN n_bc / lag(n_c) OVER text
                WHEN n_c > 0 THEN n_c / (total - 1)
                ELSE 1 / total END AS frequency
    FROM counted WINDOW text AS (PARTITION BY row_id ORDER BY place))
SELECT any_value(doc_id) AS doc_id, count(frequency) AS n_words, count(*) FILTER (unseen) AS n_unseen,
       coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(frequency) + backoffs * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (row_id) GROUP BY row_id
"""

REPEATED_PASSAGES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), {_SPACED}) AS words
    FROM documents),
words AS (
    SELECT row_id, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS passage
    FROM texts),
judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM words),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged),
totals AS (
    SELECT row_id, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY row_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_id)
"""

PAGE_VERDICTS = f"""
WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, page_id,
           {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all({_LOWER_TEXT}, {_SPACED}) AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT row_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row_id, b.row_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(row_id, reached_id) AS (
    SELECT row_id, doc_id FROM texts
    UNION SELECT other, reached_id FROM reached JOIN links USING (row_id))
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM texts
JOIN (SELECT row_id, min(reached_id) AS component_id FROM reached GROUP BY row_id) USING (row_id)
LEFT JOIN (SELECT DISTINCT row_id, size FROM sized) USING (row_id)
"""
