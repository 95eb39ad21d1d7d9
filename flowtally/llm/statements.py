"""DuckDB reference queries for the parts of `queries` that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(sha1(payload), 1 + place // 8 * 10, 10))::BIGINT
                    >> (35 - place % 8 * 5)) % 32]
           FOR place IN range(32)], '') AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to
FROM payloads
"""

LICENSE_LABELS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), names(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), starts AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM texts
), places AS (
    SELECT serial, label, start
    FROM starts JOIN names ON word = phrase[1] JOIN texts USING (serial)
    WHERE words[start + 1 : start + len(phrase)] = phrase
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (serial)
GROUP BY serial
"""

URL_VERDICTS_SQL = r"""
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
)
SELECT page_id, host, path,
       (SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
        WHERE (host = domain OR ends_with(host, '.' || domain))
          AND starts_with(path, prefix)) AS rule
FROM located
"""
