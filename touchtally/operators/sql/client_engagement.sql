WITH clients AS (
    SELECT client_id,
        count(*) AS total_contacts,
        sum(response_flag)::BIGINT AS total_responses,
        sum(conversion_flag)::BIGINT AS total_conversions,
        sum(cents) / 100 AS total_revenue,
        min(deployment_date) AS first_contact_date,
        max(deployment_date) AS last_contact_date,
        round(10000 * total_responses / total_contacts) / 100 AS response_rate,
        round(10000 * total_conversions / total_contacts) / 100 AS conversion_rate,
        round(sum(cents) / total_contacts) / 100 AS revenue_per_contact
    FROM {{recent_deployments}}
    GROUP BY client_id
)
SELECT *,
    (DATE '2026-01-20' - last_contact_date)::INTEGER AS days_since_last_contact,
    (last_contact_date - first_contact_date)::INTEGER AS customer_lifetime_days,
    round(
        0.3 * response_rate::DECIMAL(24, 2) + 0.5 * conversion_rate::DECIMAL(24, 2)
            + 0.2 * least(coalesce(revenue_per_contact, 100), 100)::DECIMAL(24, 2),
        2
    )::DOUBLE AS engagement_score,
    CASE
        WHEN conversion_rate >= 10 AND total_revenue >= 1000 THEN 'High Value'
        WHEN conversion_rate >= 5 OR total_revenue >= 500 THEN 'Medium Value'
        WHEN response_rate >= 20 THEN 'Engaged Non-Converter'
        WHEN total_contacts >= 10 THEN 'Over-Contacted'
        ELSE 'Low Engagement'
    END AS client_segment
FROM clients
