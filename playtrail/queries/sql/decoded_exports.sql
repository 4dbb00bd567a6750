-- Each distinct exported row with its parsed time, and its names if they are a list of strings and nulls.
SELECT *,
    CASE WHEN regexp_full_match(played_at, '\d\d?/\d\d?/\d{4} - ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
             AND played_at NOT LIKE '%/0000 %'
        THEN try_strptime(played_at, '%d/%m/%Y - %H:%M:%S') END AS played_at_local,
    CASE WHEN json_valid(artists) THEN json_type(artists) END AS artists_type,
    CASE WHEN artists_type = 'ARRAY' THEN
        CASE WHEN list_has_all(['VARCHAR', 'NULL'], json_type(artists, '$$[*]')) THEN artists::JSON::VARCHAR[] END
    END AS names
FROM (SELECT DISTINCT * FROM track_exports)
