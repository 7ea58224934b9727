WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, doc_id,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(text, '[\x20\x09-\x0D]+', '', 'g') AS packed,
        [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT text_id, place, list(word) OVER (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS ahead
    FROM (SELECT text_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), repeated AS (
    SELECT text_id, place
    FROM windows
    WHERE len(ahead) = 3
    QUALIFY count(*) OVER (PARTITION BY text_id, ahead) > 1
), repeats AS (
    SELECT text_id, count(DISTINCT covered) AS covered
    FROM (SELECT text_id, unnest(range(place, place + 3)) AS covered FROM repeated)
    GROUP BY text_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(packed) AS word_chars,
        len(regexp_extract_all(packed, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        coalesce(length(array_to_string(lines, '')), 0) AS line_chars,
        coalesce(length(array_to_string(list_distinct(lines), '')), 0) AS distinct_line_chars,
        len(regexp_extract_all(packed, '[\p{L}\p{M}]')) AS n_letters,
        len(regexp_extract_all(packed, '\p{Lu}')) AS n_capitals,
        len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•◦‣][\s\v]')]) AS n_bullets,
        len([
            line FOR line IN lines IF regexp_matches(right(line, 8), '(\.\.\.|…)[\s\v]*$')
        ]) AS n_ellipses,
        len(regexp_extract_all(packed, '\x{FFFD}')) AS n_damaged_chars
    FROM texts LEFT JOIN repeats USING (text_id)
), judged AS (
    SELECT *, [
        IF(n_words < 50, 'too_short', NULL),
        IF(100 * n_repeat_words > 50 * n_words, 'repeated_phrases', NULL),
        IF(100 * n_symbols > 10 * n_words, 'symbols', NULL),
        IF(100 * (line_chars - distinct_line_chars) > 30 * line_chars, 'repeated_lines', NULL),
        IF(word_chars < 2 * n_words, 'short_words', NULL),
        IF(word_chars > 15 * n_words, 'long_words', NULL),
        IF(100 * n_letters < 60 * word_chars, 'few_letters', NULL),
        IF(100 * n_capitals > 50 * n_letters, 'shouting', NULL),
        IF(n_lines > 2 AND 100 * n_bullets > 90 * n_lines, 'bullet_list', NULL),
        IF(n_lines > 2 AND 100 * n_ellipses > 30 * n_lines, 'teasers', NULL),
        IF(100 * n_damaged_chars > word_chars, 'damaged_encoding', NULL)
    ] AS rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_count(rules[1:2]) > 0 AS base_failed,
    list_count(rules) = 0 AS kept,
    list_sum([IF(rules[n + 1] IS NULL, 0, 1 << n) FOR n IN range(len(rules))])::BIGINT AS failures,
    [rule FOR rule IN rules IF rule IS NOT NULL] AS failed_rules
FROM judged
