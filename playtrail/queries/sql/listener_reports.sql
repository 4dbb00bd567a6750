SELECT listener_id,
    concat_ws(chr(10),
        format('**{:,}** songs listened to', total_plays), '',
        format('- **{}** unique artists', unique_artists),
        format('- **{}** unique albums', unique_albums),
        format('- **{}** unique songs', unique_songs),
        format('- **{:.1f}** songs per day (average)', daily_average)) AS totals_text,
    CASE WHEN len(top_artists) = 0 THEN 'No data yet' ELSE array_to_string(
        list_transform(top_artists, lambda top, place: format('{}. {} ({} plays)', place, top.name, top.plays)), chr(10)
    ) END AS artists_text,
    format('- Current: **{}** days{}- Longest: **{}** days', current_streak, chr(10), longest_streak) AS streak_text,
    format('- Peak hour: **{:02d}:00**', coalesce(peak_hour, 0)) AS peak_text,
    concat_ws(chr(10) || chr(10), '# Listening history of listener ' || listener_id,
        '## Lifetime Stats', totals_text, '## Top Artists (All Time)', artists_text,
        '## Listening Streak', streak_text, '## Listening Patterns', peak_text) AS report
FROM $stats_summary LEFT JOIN $peak_hour USING (listener_id)
