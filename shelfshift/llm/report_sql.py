"""Brute-force DuckDB reference queries for the reports that can be expressed exactly in SQL."""

COMMON_LINE_REPORT = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

_SIMILARITY_GRAPH_CTE = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {words} - 1 FOLLOWING)
        AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM worded)
    QUALIFY place <= greatest(n - {words} + 1, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= {percent} * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)"""

NEAR_DUPLICATE_REPORT = _SIMILARITY_GRAPH_CTE.format(words=5, percent=75) + """
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

JACCARD_REPORT = _SIMILARITY_GRAPH_CTE.format(words=4, percent=85) + """
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS group_size
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

URL_REPORT = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM pages
), sites(action, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns AS (
    SELECT unnest(['^adult^', '^porn^', '^xxx^', '^casino^', '^bets^', '^poker^', '^cheap^*pills^',
                   '^viagra^', '^spam^', '^ads^', '^adserver^', '/wp-login.php^', '/cart/*^add^'])
           AS pattern
), judged AS (
    SELECT page_id, host, path,
           (SELECT max({size: length(site || prefix), action: action, rule: site || prefix})
            FROM sites WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix))
               AS best,
           (SELECT arg_max(pattern, (length(pattern), pattern)) FROM patterns
            WHERE regexp_matches(' ' || address || ' ', '(?s)' || replace(
                replace(replace(pattern, '.', '\.'), '*', '.*'), '^', '[^a-z0-9]'))) AS found
    FROM parts
)
SELECT page_id, host, path, best.rule AS rule,
       coalesce(best.action, if(found IS NULL, 'allow', 'block')) AS verdict,
       if(best IS NULL, found, NULL) AS pattern
FROM judged
"""
