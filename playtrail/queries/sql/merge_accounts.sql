WITH linked AS (
    SELECT play_id, plays.listener_id, account_id, plays.listener_id != account_id AS is_retired,
        CASE WHEN is_retired AND zone_known
            THEN date_trunc('second', timezone(if(zone_known, zone_name, 'UTC'), played_at_utc))
            ELSE played_at_local END AS new_local,
        row_number() OVER (
            PARTITION BY account_id, played_at_utc, song_name, artists ORDER BY is_retired, play_id
        ) > 1 AND is_retired AS is_duplicate
    FROM plays JOIN $linked_listeners USING (listener_id)
    JOIN $listener_settings AS settings ON settings.listener_id = account_id
),
judged AS (
    SELECT *, CASE
        WHEN NOT is_retired THEN 'own'
        WHEN is_duplicate THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY account_id, new_local, is_duplicate ORDER BY is_retired, play_id) > 1
            THEN 'collision'
        ELSE 'moved' END AS outcome
    FROM linked
)
SELECT play_id, judged.listener_id, account_id, new_local AS played_at_local, outcome,
    count(*) FILTER (outcome IN ('own', 'moved')) OVER account AS history_plays,
    coalesce(play_count, 0) + count(*) FILTER (outcome = 'moved') OVER account AS total_plays
FROM judged LEFT JOIN play_counters ON play_counters.listener_id = account_id
WINDOW account AS (PARTITION BY account_id)
QUALIFY is_retired
