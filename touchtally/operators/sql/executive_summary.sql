SELECT 'Campaign Analysis Summary' AS report_title,
    count(DISTINCT tactic_id) AS total_deployments,
    count(DISTINCT client_id) AS unique_clients,
    count(DISTINCT campaign_id) AS total_campaigns,
    round(10000 * sum(response_flag) / count(response_flag)) / 100 AS overall_response_rate,
    round(10000 * sum(conversion_flag) / count(conversion_flag)) / 100 AS overall_conversion_rate,
    sum(cents) / 100 AS total_revenue
FROM {{recent_deployments}}
