SELECT * FROM {{optimal_frequency_raw}} ORDER BY avg_revenue DESC, channel, contacts_last_30d LIMIT 10
