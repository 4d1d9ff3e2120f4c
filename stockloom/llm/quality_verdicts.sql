-- What quality_verdicts returns, in DuckDB's dialect.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc, place, [word, lead(word) OVER text, lead(word, 2) OVER text] AS content
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW text AS (PARTITION BY doc ORDER BY place)
), repeats AS (
    SELECT doc, count(DISTINCT place + step) AS n_repeat_words
    FROM (
        SELECT * FROM windows WHERE content[3] IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc, content) > 1
    ), range(3) AS steps(step)
    GROUP BY doc
), lines AS (
    SELECT *, lower(regexp_replace(line, '[^\pL\pM]', '', 'g')) AS letters
    FROM (
        SELECT doc, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
        FROM docs
    )
), duplicates AS (
    SELECT doc, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc
), boilerplate AS (
    SELECT doc, count(*) AS n_removed_lines, sum(length(line)) AS removed_chars
    FROM (
        SELECT * FROM lines WHERE regexp_matches(line, '\pL')
        QUALIFY count(DISTINCT content) OVER (PARTITION BY source, letters)
            > greatest(5, 0.01 * count(DISTINCT content) OVER (PARTITION BY source))
    )
    GROUP BY doc
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(removed_chars, 0) > 0.5 * length(text) AS depleted
    FROM docs
    LEFT JOIN repeats USING (doc)
    LEFT JOIN duplicates USING (doc)
    LEFT JOIN boilerplate USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept,
       n_removed_lines, depleted
FROM measured
