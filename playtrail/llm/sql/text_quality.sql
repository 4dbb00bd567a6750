WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM placed
    QUALIFY place <= n_words - 4
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    )
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x7F\x{FFFD}]')) AS n_garbled,
        len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines,
        len([line FOR line IN lines IF regexp_matches(line, '[.!?"''”»。！？][\x20\x09-\x0D]*$')]) AS n_sentence_lines
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 10 * n_dup_lines <= 3 * n_lines AND 10 * n_symbols <= n_words
        AND 2 * n_capitals <= word_chars AND 100 * n_garbled <= word_chars
        AND (5 * n_letterless_words > n_words)::INT + (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::INT
            + (10 * n_bullet_lines > 9 * n_lines)::INT + (10 * n_ellipsis_lines > 3 * n_lines)::INT
            + (25 * n_sentence_lines < 3 * n_lines)::INT + (n_words > 100000)::INT <= 1 AS kept
FROM measured
