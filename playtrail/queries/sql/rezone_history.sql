SELECT play_id, listener_id, old_local, new_local,
    new_local::DATE AS played_at_date, hour(new_local)::INT AS played_at_hour,
    dayname(new_local) AS played_at_weekday,
    row_number() OVER (PARTITION BY listener_id, new_local ORDER BY play_id) = 1 AS kept
FROM (
    SELECT play_id, listener_id, plays.played_at_local AS old_local,
        coalesce(moved.played_at_local, plays.played_at_local) AS new_local
    FROM plays JOIN $localize_plays AS moved USING (play_id, listener_id)
)
QUALIFY new_local != old_local OR NOT kept
