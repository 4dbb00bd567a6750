SELECT listener_id, chart,
    row_number() OVER (PARTITION BY listener_id, chart ORDER BY count(*) DESC, subject)::INT AS chart_rank,
    name, count(*) AS plays
FROM $chart_mentions
GROUP BY listener_id, chart, subject, name
QUALIFY chart_rank <= 10
