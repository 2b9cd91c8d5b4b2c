WITH RECURSIVE worded AS MATERIALIZED (
    SELECT
        row_number() OVER (ORDER BY doc_id, text) AS number,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT number, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
shingles AS MATERIALIZED (
    SELECT DISTINCT
        number,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
            AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY number ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT number, count(*) AS size FROM shingles GROUP BY number
),
shared AS (
    SELECT a.number, b.number AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.number <> b.number
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.number, other
    FROM shared JOIN sizes a ON a.number = shared.number JOIN sizes b ON b.number = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),
reached AS (
    SELECT number, doc_id AS reached_id FROM worded
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (number)
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    (SELECT min(reached_id) FROM reached WHERE reached.number = worded.number) AS component_id,
    (SELECT count(*) FROM links WHERE links.number = worded.number) AS n_links
FROM worded LEFT JOIN sizes USING (number)
