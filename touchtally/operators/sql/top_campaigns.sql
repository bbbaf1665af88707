SELECT 'Top 10 Campaigns by Conversion Rate' AS report_section,
    campaign_name, channel, total_deployments, unique_clients, response_rate, conversion_rate, total_revenue
FROM {{campaign_performance}}
WHERE total_deployments >= 1000
ORDER BY conversion_rate DESC, campaign_id, campaign_name, channel, offer_type
LIMIT 10
