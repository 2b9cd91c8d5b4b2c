WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER (ORDER BY doc_id, text) AS number,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, text FROM documents)
),
placed AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT
        number,
        place,
        word = lag(word) OVER w AS echoes,
        word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w || ' ' || lead(word, 3) OVER w
            || ' ' || lead(word, 4) OVER w AS five_words
    FROM placed
    WINDOW w AS (PARTITION BY number ORDER BY place)
),
repeats AS (
    SELECT *, count(five_words) OVER (PARTITION BY number, five_words) > 1 AS repeated FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY number ORDER BY place ROWS 4 PRECEDING) AS in_repeat FROM repeats
),
counted AS (
    SELECT number, count(*) FILTER (in_repeat) AS repeat_words, count(*) FILTER (echoes) AS echo_words
    FROM covered
    GROUP BY number
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words,
        length(regexp_replace(body, '\PL', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        coalesce(echo_words, 0) AS n_echoes,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '[.!?。][ \t\r"'')]*$'))) AS n_finished_lines
    FROM split LEFT JOIN counted USING (number)
),
judged AS (
    SELECT
        *,
        (n_words < 10)::BIGINT
            + 2 * (100 * n_repeat_words > 20 * n_words)::INT
            + 4 * (100 * n_symbols > 25 * n_words)::INT
            + 8 * (100 * n_capitals > 40 * n_letters)::INT
            + 16 * (100 * n_letters < 40 * word_chars)::INT
            + 32 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
            + 64 * (100 * n_echoes > 30 * n_words)::INT
            + 128 * (100 * n_dup_lines > 30 * n_lines)::INT
            + 256 * (100 * n_finished_lines < 12 * n_lines)::INT
            + 512 * (n_words > 100000)::INT AS failure_bits
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failure_bits & (1 + 2)) <> 0 AS base_failed,
    (failure_bits & (1 + 2 + 4 + 8 + 64)) = 0 AND bit_count(failure_bits & (16 + 32 + 128 + 256 + 512)) <= 1 AS kept,
    failure_bits,
    2 AS policy_version
FROM judged
