-- The effective settings of every listener. DuckDB's zone list has some ids that IANA's lacks.
SELECT listener_id,
    coalesce(zone_name, 'Europe/London') AS zone_name,
    coalesce(zone_name, 'Europe/London') IN (
        SELECT name FROM pg_timezone_names()
        WHERE name NOT LIKE 'SystemV/%' AND (length(name) != 3
            OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
    ) AS zone_known,
    CASE WHEN max_history_size > 0 THEN max_history_size ELSE 200 END AS snapshot_size,
    CASE WHEN fetch_limit BETWEEN 1 AND 50 THEN fetch_limit ELSE 50 END AS page_size,
    coalesce(max_history_size > 0, true) AND coalesce(fetch_limit BETWEEN 1 AND 50, true) AS numbers_valid
FROM (
    SELECT listener_id FROM listeners UNION SELECT listener_id FROM poll_pages UNION SELECT listener_id FROM plays
) LEFT JOIN listeners USING (listener_id)
