SELECT listener_id, sum(plays)::BIGINT AS credits, max(share) AS top_share,
    exp(-sum(share * ln(share))) AS effective_artists, sum(share * reach) AS mainstream
FROM (
    SELECT *, plays / sum(plays) OVER (PARTITION BY listener_id) AS share,
        count(*) OVER (PARTITION BY artist) / count(DISTINCT listener_id) OVER () AS reach
    FROM $listener_artists
)
GROUP BY listener_id
