-- The deployments that the unrounded reports cover.
SELECT * FROM {{recent_deployments}} WHERE deployment_date >= DATE '2026-01-20' - 548
