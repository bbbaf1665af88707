SELECT client_id, engagement_score,
    row_number() OVER (ORDER BY engagement_score DESC, client_id) AS score_rank,
    (10 * (score_rank - 1) // count(*) OVER () + 1)::INTEGER AS decile
FROM {{client_engagement}}
WHERE client_id IS NOT NULL
