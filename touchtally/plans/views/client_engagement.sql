WITH clients AS (
    SELECT client_id,
        count(*) AS total_contacts,
        sum(response_flag) AS total_responses,
        sum(conversion_flag) AS total_conversions,
        sum(cents) / 100 AS total_revenue,
        min(deployment_date) AS first_contact_date,
        max(deployment_date) AS last_contact_date,
        round(10000 * sum(response_flag) / count(*)) AS response_points,
        round(10000 * sum(conversion_flag) / count(*)) AS conversion_points,
        round(sum(cents) / count(*)) AS cents_per_contact
    FROM in_period
    GROUP BY client_id
), rated AS (
    SELECT *, response_points / 100 AS response_rate, conversion_points / 100 AS conversion_rate FROM clients
)
SELECT client_id, total_contacts, total_responses, total_conversions, total_revenue,
    first_contact_date, last_contact_date, response_rate, conversion_rate,
    cents_per_contact / 100 AS revenue_per_contact,
    datediff(DATE '{period.end}', last_contact_date) AS days_since_last_contact,
    datediff(last_contact_date, first_contact_date) AS customer_lifetime_days,
    round((
        {scoring.RESPONSE_WEIGHT} * response_points + {scoring.CONVERSION_WEIGHT} * conversion_points
            + {scoring.REVENUE_WEIGHT} * least(cents_per_contact, 100 * {scoring.FULL_MARKS_REVENUE})
    ) / 100) / 100 AS engagement_score,
    CASE
        WHEN conversion_rate >= {rules.high_value_conversion_rate} AND total_revenue >= {rules.high_value_revenue}
            THEN 'High Value'
        WHEN conversion_rate >= {rules.medium_value_conversion_rate} OR total_revenue >= {rules.medium_value_revenue}
            THEN 'Medium Value'
        WHEN response_rate >= {rules.engaged_response_rate} THEN 'Engaged Non-Converter'
        WHEN total_contacts >= {rules.over_contacted_contacts} THEN 'Over-Contacted'
        ELSE 'Low Engagement'
    END AS client_segment
FROM rated
