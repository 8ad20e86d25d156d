"""DuckDB reference queries that the tests use to verify all or part of the corpus jobs' output."""

from quotelake.llm.documents import WORD_PATTERN

_LOWERCASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = f"""regexp_extract_all({_LOWERCASE_SQL.format("coalesce(text, '')")}, '{WORD_PATTERN}')"""

# The contamination report, excluding each document's longest match.
BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

# The license scan columns derived from the three plain phrases.
PLAIN_LICENSE_PHRASES_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
runs AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later) AS three,
           three || ' ' || lead(word, 3) OVER later AS four
    FROM places WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, place, CASE WHEN four = 'under the mit license' THEN 'mit' WHEN three = 'cc by nc' THEN 'cc-by-nc'
                               WHEN four = 'apache license version 2' THEN 'apache-2' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN found USING (doc_id)
GROUP BY ALL
"""

# The URL filter's verdicts, assuming no page has an alias.
URL_RULE_VERDICTS_SQL = f"""
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), places AS (
    SELECT page_id, {_LOWERCASE_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
