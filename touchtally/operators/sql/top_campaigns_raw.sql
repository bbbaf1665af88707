SELECT * FROM {{campaign_performance_raw}}
ORDER BY conversion_rate DESC, campaign_id, campaign_name, channel, offer_type
LIMIT 5
