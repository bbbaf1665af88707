SELECT tactic_id, client_id, campaign_id, campaign_name, deployment_date, channel, offer_type,
    response_flag, response_date, conversion_flag, conversion_date, revenue,
    (deployment_date - lag(deployment_date) OVER in_sequence)::INTEGER AS days_since_last_contact,
    row_number() OVER in_sequence AS contact_number,
    contacts_last_30d, contacts_last_60d, contacts_last_90d
FROM {{recent_frequencies}}
WINDOW in_sequence AS (
    PARTITION BY client_id
    ORDER BY deployment_date, tactic_id, campaign_id, campaign_name, channel, offer_type,
        response_flag, response_date, conversion_flag, conversion_date, revenue
)
