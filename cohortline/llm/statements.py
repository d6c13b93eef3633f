"""Reference DuckDB SQL for some of the reports. Tests compare the Spark output against it."""

import string

_TO_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_SPACES = "' ' || chr(9) || chr(11) || chr(12) || chr(13)"

URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT
        row_number() OVER () AS page_row,
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites (site, prefix, verdict) AS (
    VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), words (word) AS (
    SELECT unnest(['ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx'])
), fitting AS (
    SELECT parts.*, 2 AS priority, site || prefix AS pattern, verdict
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    UNION ALL
    SELECT parts.*, 1, '*^' || word || '^*', 'block'
    FROM parts JOIN words ON list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
    UNION ALL
    SELECT parts.*, 0, NULL, 'allow' FROM parts
)
SELECT page_id, host, path, CASE WHEN priority = 2 THEN pattern END AS rule, verdict, pattern
FROM fitting
QUALIFY row_number() OVER (
    PARTITION BY page_row ORDER BY priority DESC, length(pattern) DESC, pattern DESC
) = 1
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS largest_id
    FROM pages
), decided AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest_id AS revisits
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN largest_id END AS refers_to
FROM decided
"""

DEDUPLICATED_LINES_SQL = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number FROM split
), keyed AS (
    SELECT *, translate(trim(line, {_SPACES}), {_TO_LOWER}) AS key
    FROM numbered
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""
