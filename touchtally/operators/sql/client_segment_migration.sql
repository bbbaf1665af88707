WITH halves AS (
    SELECT client_id, deployment_date >= DATE '2025-04-20' AS is_later,
        round(10000 * sum(conversion_flag) / count(*)) / 100 AS conversion_rate,
        CASE
            WHEN conversion_rate >= 10 AND sum(cents) / 100 >= 1000 THEN 'High Value'
            WHEN conversion_rate >= 5 OR sum(cents) / 100 >= 500 THEN 'Medium Value'
            WHEN round(10000 * sum(response_flag) / count(*)) / 100 >= 20 THEN 'Engaged Non-Converter'
            WHEN count(*) >= 10 THEN 'Over-Contacted'
            ELSE 'Low Engagement'
        END AS client_segment
    FROM {{known_client_deployments}}
    GROUP BY client_id, is_later
)
SELECT coalesce(earlier.client_segment, 'Not Contacted') AS from_segment,
    coalesce(later.client_segment, 'Not Contacted') AS to_segment,
    count(*) AS clients
FROM (FROM halves WHERE NOT is_later) earlier FULL JOIN (FROM halves WHERE is_later) later USING (client_id)
GROUP BY from_segment, to_segment
