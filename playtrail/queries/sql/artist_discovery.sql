SELECT listener_id, month_start, count(DISTINCT artist) AS artists_heard,
    count(DISTINCT artist) FILTER (month_start = first_month) AS new_artists,
    count(DISTINCT artist) FILTER (month_start = first_month AND last_month > first_month) AS kept_artists,
    count(*) FILTER (month_start = first_month) / count(*) AS new_share
FROM (
    SELECT listener_id, artist, date_trunc('month', played_at_date)::DATE AS month_start,
        min(month_start) OVER (PARTITION BY listener_id, artist) AS first_month,
        max(month_start) OVER (PARTITION BY listener_id, artist) AS last_month
    FROM $artist_credits
)
GROUP BY listener_id, month_start
