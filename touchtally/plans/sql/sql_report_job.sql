WITH stacked AS (
    SELECT 'executive_summary' AS report, 1 AS row_no, total_deployments AS deployments,
        overall_response_rate AS response_rate, overall_conversion_rate AS conversion_rate, *
    FROM {{executive_summary}}
    UNION ALL BY NAME
    SELECT 'top_campaigns' AS report, total_deployments AS deployments, *,
        row_number() OVER (ORDER BY conversion_rate DESC, campaign_id, campaign_name, channel, offer_type)
            AS row_no
    FROM {{campaign_performance}}
    WHERE total_deployments >= 1000
    QUALIFY row_no <= 10
    UNION ALL BY NAME
    SELECT 'frequency_recommendation' AS report, sample_size AS deployments, *,
        row_number() OVER (ORDER BY channel, optimal_contacts_per_30d) AS row_no
    FROM {{frequency_recommendation}}
)
SELECT report, row_no::INTEGER AS row_no, campaign_name, channel, optimal_contacts_per_30d, deployments,
    unique_clients, total_campaigns, response_rate, conversion_rate, total_revenue, avg_revenue
FROM stacked
