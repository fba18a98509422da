"""DuckDB SQL reference implementations of corpus queries. Input tables must have unique ids."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_TRIMMED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

WORDS_WITHOUT_REPEATS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), stretches AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS stretch, count(*) OVER ahead AS size
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM stretches WHERE size = 13
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY stretch)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeated
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

TEXTS_WITHOUT_SHARED_LINES = f"""
WITH split AS (
    SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, {_LOWER.format(_TRIMMED_LINE)} AS line_key FROM placed
), shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS goes FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), item_starts AS (
    SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0
), item_windows AS (
    SELECT item_id, words[place : place + size - 1] AS stretch FROM item_starts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
    FROM placed
), doc_windows AS (
    SELECT doc_id, place, size, following[1 : size] AS stretch
    FROM ahead JOIN (SELECT DISTINCT size FROM items) ON size BETWEEN 1 AND len(following)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM doc_windows JOIN item_windows USING (stretch)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
