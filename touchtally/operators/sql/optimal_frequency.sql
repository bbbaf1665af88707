WITH groups AS (
    SELECT channel, contacts_last_30d,
        count(*) AS sample_size,
        round(10000 * sum(response_flag) / count(response_flag)) / 100 AS response_rate,
        sum(conversion_flag) AS converted,
        count(conversion_flag) AS flagged,
        sum(cents) / count(cents) AS mean_cents
    FROM {{recent_frequencies}}
    GROUP BY channel, contacts_last_30d
    HAVING sample_size >= 100
), baselines AS (
    SELECT DISTINCT ON (channel) * FROM groups ORDER BY channel, contacts_last_30d
)
SELECT g.channel, g.contacts_last_30d, g.sample_size, g.response_rate,
    round(10000 * g.converted / g.flagged) / 100 AS conversion_rate,
    round(g.mean_cents) / 100 AS avg_revenue,
    round(10000 * (g.converted * b.flagged - b.converted * g.flagged) / nullif(b.converted * g.flagged, 0))
        / 100 AS conversion_lift_pct,
    (rank() OVER (PARTITION BY g.channel ORDER BY g.mean_cents DESC))::INTEGER AS revenue_rank
FROM groups g JOIN baselines b ON g.channel IS NOT DISTINCT FROM b.channel
