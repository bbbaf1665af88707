WITH groups AS (
    SELECT channel, contacts_last_30d, count(*) AS n, count(*) FILTER (conversion_flag = 1) AS c
    FROM {{recent_frequencies}}
    GROUP BY channel, contacts_last_30d
    HAVING n >= 100
), compared AS (
    SELECT *,
        min(contacts_last_30d) OVER same_channel AS baseline_contacts,
        arg_min(n, contacts_last_30d) OVER same_channel AS n0,
        arg_min(c, contacts_last_30d) OVER same_channel AS c0,
        (c + c0) / (n + n0) AS p
    FROM groups
    WINDOW same_channel AS (PARTITION BY channel)
)
SELECT channel, contacts_last_30d, n AS sample_size, c AS conversions, baseline_contacts,
    CASE WHEN contacts_last_30d > baseline_contacts AND p NOT IN (0, 1)
        THEN (c / n - c0 / n0) / sqrt(p * (1 - p) * (1 / n + 1 / n0))
    END AS z_score,
    CASE
        WHEN contacts_last_30d = baseline_contacts THEN 'baseline'
        WHEN z_score >= 1.96 THEN 'higher'
        WHEN z_score <= -1.96 THEN 'lower'
        ELSE 'unclear'
    END AS finding
FROM compared
