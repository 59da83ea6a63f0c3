"""Independent DuckDB SQL reference implementations of selected queries, used by the tests."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_UPPER_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_LONGEST_RULE = """(
    SELECT max_by(r, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || {host}, '.' || r.host) AND starts_with({path}, r.path)
)"""

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
           regexp_extract(translate(coalesce(url, ''), {_UPPER_TO_LOWER}), '://([^/?#]*)', 1) host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_replace(host, '^.*@|[.]?(:[0-9]*)?$', '', 'g') AS tidy_host,
           regexp_replace('/' || path, '/+', '/', 'g') AS tidy_path
    FROM pages
), fitted AS (
    SELECT *, {_LONGEST_RULE.format(host="a.host", path="a.path")} AS written,
           {_LONGEST_RULE.format(host="a.tidy_host", path="a.tidy_path")} AS tidy
    FROM addresses a
)
SELECT page_id, host, path, written.host || written.path AS rule,
       coalesce(written.verdict, tidy.verdict, 'allow') AS verdict
FROM fitted
"""

TEXT_STATISTICS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id,
           regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
           [l FOR l IN split(coalesce(text, ''), chr(10)) IF regexp_matches(l, {_WORD_PATTERN})] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), placed AS (
    SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT n, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS content
    FROM placed WINDOW w AS (PARTITION BY n ORDER BY place)
), repeated AS (
    SELECT n, count(DISTINCT place + step) AS words
    FROM (
        FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY n, content) > 1
    ), range(3) steps(step)
    GROUP BY n
)
SELECT doc_id, len(d.words) AS n_words,
       length(coalesce(array_to_string(d.words, ''), '')) AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(r.words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs d LEFT JOIN repeated r USING (n)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT doc_id, regexp_extract_all(translate(text, {_UPPER_TO_LOWER}), {_WORD_PATTERN}) AS words
        FROM documents
    )
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY one, other, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE letters(letter) AS (SELECT unnest(['A', 'B', 'C', 'D', 'E'])),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, {_WORD_PATTERN}) AS words
    FROM documents
), judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           if(len(words) < 200, 'A', '')
           || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(content, '[A-Z]')) > 3 * length(content), 'C', '')
           || if(regexp_matches(content, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '') AS failed
    FROM texts
), steps AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, (FROM orders WHERE length(filter_order) = 5), range(1, 6) numbers(step)
), counts AS (
    SELECT part, filter_order, step::INT AS step, letter,
           count(*) FILTER (NOT gone AND NOT fails) AS kept,
           count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM counts
"""
