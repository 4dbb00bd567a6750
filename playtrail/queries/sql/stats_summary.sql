WITH tops AS (
    SELECT listener_id,
        list({'name': name, 'plays': plays} ORDER BY chart_rank) FILTER (chart = 'artist') AS top_artists,
        list({'name': name, 'plays': plays} ORDER BY chart_rank) FILTER (chart = 'album') AS top_albums,
        list({'name': name, 'plays': plays} ORDER BY chart_rank) FILTER (chart = 'song') AS top_songs
    FROM $ranked_chart
    WHERE chart_rank <= 5
    GROUP BY listener_id
),
hours AS (
    SELECT listener_id, list({'hour': played_at_hour, 'plays': plays} ORDER BY played_at_hour) AS plays_by_hour
    FROM $plays_by_hour
    GROUP BY listener_id
),
weekdays AS (
    SELECT listener_id, list({'weekday': played_at_weekday, 'plays': plays} ORDER BY
        list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], played_at_weekday)
    ) AS plays_by_weekday
    FROM $plays_by_weekday
    GROUP BY listener_id
)
SELECT listener_id, coalesce(play_count, 0) AS total_plays,
    coalesce(unique_artists, 0) AS unique_artists, coalesce(unique_albums, 0) AS unique_albums,
    coalesce(unique_songs, 0) AS unique_songs, coalesce(top_artists, []) AS top_artists,
    coalesce(top_albums, []) AS top_albums, coalesce(top_songs, []) AS top_songs,
    coalesce(current_streak, 0) AS current_streak, coalesce(longest_streak, 0) AS longest_streak,
    coalesce(daily_average, 0) AS daily_average,
    coalesce(plays_by_hour, []) AS plays_by_hour, coalesce(plays_by_weekday, []) AS plays_by_weekday
FROM $unique_counts
JOIN $listening_streaks USING (listener_id)
JOIN $daily_average USING (listener_id)
LEFT JOIN tops USING (listener_id)
LEFT JOIN hours USING (listener_id)
LEFT JOIN weekdays USING (listener_id)
FULL JOIN play_counters USING (listener_id)
