WITH contacts AS MATERIALIZED (
    SELECT *, deployment_date >= DATE '2025-07-20' AS is_later FROM {{recent_frequencies}}
), recommended AS (
    SELECT channel, contacts_last_30d AS recommended_contacts, count(*) AS sample_size, avg(cents) / 100 AS avg_revenue
    FROM contacts
    WHERE NOT is_later
    GROUP BY channel, contacts_last_30d
    HAVING count(*) >= 100
    QUALIFY row_number() OVER (PARTITION BY channel ORDER BY avg_revenue DESC, contacts_last_30d) = 1
)
SELECT recommended.*,
    count(*) FILTER (contacts_last_30d = recommended_contacts) AS later_sample_size,
    avg(cents) FILTER (contacts_last_30d = recommended_contacts) / 100 AS later_avg_revenue,
    avg(cents) FILTER (contacts_last_30d <> recommended_contacts) / 100 AS later_avg_revenue_elsewhere,
    later_avg_revenue > later_avg_revenue_elsewhere AS held_up
FROM recommended LEFT JOIN contacts ON is_later AND contacts.channel IS NOT DISTINCT FROM recommended.channel
GROUP BY recommended.channel, recommended_contacts, sample_size, avg_revenue
