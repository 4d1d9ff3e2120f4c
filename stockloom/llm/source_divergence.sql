WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT + 5 AS smoothed
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, occurrences,
           1 + 1000000000 * (coalesce(occurrences, 0)::HUGEINT + 5)
               // sum(coalesce(occurrences, 0) + 5) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * smoothed // sum(smoothed) OVER (PARTITION BY lang, source) AS q
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS occurrences FROM uses GROUP BY ALL)
        USING (lang, source, term)
), findings AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum(abs(a.p - b.p)), 0) AS value
    FROM sources one
    JOIN sources other ON other.lang = one.lang AND other.source <> one.source
    LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE occurrences > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
