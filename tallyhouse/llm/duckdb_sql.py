"""DuckDB SQL equivalents of some of the text queries, over views named ``documents`` and ``benchmark``."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word = lag(word) OVER in_text AS echoes,
        list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (SELECT * FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(8) AS steps(step) GROUP BY doc_id),
echoes AS (SELECT doc_id, count(*) AS n FROM windows WHERE echoes GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (base_failed OR (n_dup_lines > 2 AND 100 * n_dup_lines > 30 * len(lines))
        OR 100 * coalesce(echoes.n, 0) > 30 * n_words OR 10 * n_symbols > n_words
        OR 100 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) > 40 * n_words
        OR 2 * len(regexp_extract_all(text, '\p{{Lu}}{{2,}}')) > n_words
        OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words) AS kept
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN echoes USING (doc_id)"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT source, target FROM shared JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM split
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

_TERMS = _LOWER_WORDS.replace(r"\x20\x09-\x0D", r"\x00-\x2F\x3A-\x60\x7B-\x7F")

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id, {_TERMS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS n,
        unnest([words[first:first + 9] FOR first IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM items WHERE len(words) > 0),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM placed),
passages AS (SELECT doc_id, place, ten[:n] AS passage FROM runs, (SELECT DISTINCT n FROM windows)),
covered AS (SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit FROM passages JOIN windows USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""
