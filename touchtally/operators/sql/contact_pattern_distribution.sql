SELECT window_days, contacts, count(*) AS deployments, count(DISTINCT client_id) AS clients
FROM {{window_frequencies}}
GROUP BY window_days, contacts
