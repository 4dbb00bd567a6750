WITH RECURSIVE links AS (
    SELECT unnest([artist_a, artist_b]) AS artist, unnest([artist_b, artist_a]) AS partner FROM $artist_collaborations
),
reached(artist, origin) AS (
    SELECT DISTINCT artist, artist FROM $artist_credits
    UNION
    SELECT partner, origin FROM reached JOIN links USING (artist) WHERE origin < partner
)
SELECT artist, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, coalesce(partners, 0) AS partners
FROM (SELECT artist, min(origin) AS group_name FROM reached GROUP BY artist)
LEFT JOIN (SELECT artist, count(*) AS partners FROM links GROUP BY artist) USING (artist)
