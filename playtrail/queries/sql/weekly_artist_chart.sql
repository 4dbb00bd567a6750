WITH chart AS (
    SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, artist)::INT AS chart_rank,
        artist, count(*) AS plays
    FROM (SELECT date_trunc('week', played_at_date)::DATE AS week_start, artist FROM $artist_credits)
    GROUP BY week_start, artist
    QUALIFY chart_rank <= 10
)
SELECT chart.*, max(past.chart_rank) FILTER (past.week_start = chart.week_start - 7) AS previous_rank,
    count(*) AS weeks_on_chart, min(past.chart_rank) AS best_rank
FROM chart JOIN chart AS past ON past.artist = chart.artist AND past.week_start <= chart.week_start
GROUP BY ALL
