WITH RECURSIVE heard AS (SELECT DISTINCT listener_id, played_at_utc, song_name, artists FROM plays),
links AS (
    SELECT a.listener_id, b.listener_id AS partner
    FROM heard AS a JOIN heard AS b USING (played_at_utc, song_name, artists)
    WHERE a.listener_id != b.listener_id
    GROUP BY ALL
    HAVING count(*) >= 10
),
reached(listener_id, origin) AS (
    SELECT DISTINCT listener_id, listener_id FROM links
    UNION
    SELECT partner, origin FROM reached JOIN links USING (listener_id)
),
members AS (SELECT listener_id, min(origin) AS account_id FROM reached GROUP BY listener_id)
SELECT listener_id, account_id, account_size, account_events
FROM members
JOIN (
    SELECT account_id, count(DISTINCT listener_id) AS account_size,
        count(DISTINCT (played_at_utc, song_name, artists)) AS account_events
    FROM members JOIN heard USING (listener_id)
    GROUP BY account_id
) USING (account_id)
