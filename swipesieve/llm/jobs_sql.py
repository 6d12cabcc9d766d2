"""DuckDB reference queries for the corpus jobs, covering the output columns that don't depend on a fitted model."""

EXACT_DUPLICATES = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW same AS (PARTITION BY text)
"""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
stripped AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM lines),
judged AS (
    SELECT *, length(bare) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM stripped
    WINDOW same AS (PARTITION BY {_ASCII_LOWER.format("bare")})
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
),
judged AS (SELECT *, payload_bytes >= 100 AND page_id > first_id AS revisits FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM judged
"""

BASE_LICENSE_PHRASES = rf"""
WITH lowered AS (SELECT doc_id, {_ASCII_LOWER.format("coalesce(text, '')")} AS text FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
runs AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM placed
),
found AS (
    SELECT doc_id, place, label
    FROM runs
    JOIN (VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc'))
        AS phrases(phrase, label) ON starts_with(run || ' ', phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id, len(words)
"""

MATCHING_URL_RULES = f"""
WITH parts AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['authority', 'path'])) FROM pages
),
parsed AS (SELECT page_id, {_ASCII_LOWER.format("authority")} AS host, path FROM parts),
rules(domain, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, max_by(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
