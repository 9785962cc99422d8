"""What some of the corpus queries return, stated plainly in DuckDB's SQL. The tests compare the two."""

from starsieve.llm.queries import URL_RULES

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORDS_SQL = rf"regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER}), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
sets AS (
    SELECT doc_id, if(len(words) < 2, words,
                      list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingles
    FROM worded
),
held AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), linked AS (
    SELECT *,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to
FROM linked
"""

URL_VERDICTS = f"""
WITH rules(rule_verdict, rule_host, rule_path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
