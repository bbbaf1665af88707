SELECT client_id,
    count(tactic_id) AS total_contacts,
    sum(response_flag)::BIGINT AS total_responses,
    sum(conversion_flag)::BIGINT AS total_conversions,
    sum(cents) / 100 AS total_revenue,
    max(deployment_date) AS last_contact_date,
    min(deployment_date) AS first_contact_date,
    total_responses / nullif(total_contacts, 0) AS response_rate,
    total_conversions / nullif(total_contacts, 0) AS conversion_rate,
    (DATE '2026-01-20' - last_contact_date)::INTEGER AS days_since_last_contact,
    (last_contact_date - first_contact_date)::INTEGER AS customer_lifetime_days,
    0.3 * response_rate + 0.5 * conversion_rate + 0.2 * total_revenue / nullif(total_contacts, 0)
        AS engagement_score
FROM {{last_548_days}}
GROUP BY client_id
