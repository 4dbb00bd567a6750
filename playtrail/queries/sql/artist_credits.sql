SELECT play_id, (generate_subscripts(artists, 1) - 1)::INT AS credit_pos, listener_id, played_at_date,
    unnest(artists) AS artist
FROM plays
