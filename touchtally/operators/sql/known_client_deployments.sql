-- Recent deployments that name a client.
SELECT * FROM {{recent_deployments}} WHERE client_id IS NOT NULL
