SELECT listener_id, artist, plays, count(*) OVER (PARTITION BY artist) AS audience,
    rank() OVER (PARTITION BY artist ORDER BY plays DESC) AS fan_rank, fan_rank / audience AS top_fraction
FROM $listener_artists
QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist) <= 5
