WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (
        SELECT unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+'
        )) AS word
        FROM documents
    )
    WHERE length(word) >= 5
    GROUP BY word
    HAVING n >= 3
),
shortened AS (
    SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
),
pairs AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word != b.word
    UNION
    SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION
    SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
),
rivals AS (
    SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS rival, max(n) AS rival_n
    FROM pairs JOIN words ON other = words.word
    GROUP BY pairs.word
),
formed AS (
    SELECT word, if(rival_n >= 2 * n, rival, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(rival_n >= 2 * n, rival_n, NULL) AS form_n
    FROM words LEFT JOIN rivals USING (word)
),
chains AS (
    SELECT word, word AS root, form AS onward FROM formed
    UNION ALL
    SELECT chains.word, formed.word, formed.form FROM chains JOIN formed ON onward = formed.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE onward IS NULL
