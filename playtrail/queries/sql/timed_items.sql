-- Every polled item with its instant, null if the time is malformed.
SELECT *,
    CASE WHEN regexp_full_match(played_at, '\d{4}-\d\d?-\d\d?T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,6})?Z')
             AND played_at NOT LIKE '0000%'
        THEN timezone('UTC',
            try_strptime(regexp_extract(played_at, '^[^.Z]*'), '%Y-%m-%dT%H:%M:%S')
            + to_microseconds(rpad(regexp_extract(played_at, '\.(\d+)', 1), 6, '0')::BIGINT))
    END AS played_at_utc
FROM $read_pages
