-- The deployments of the last 18 months, with revenue in whole cents.
SELECT *, round(revenue * 100)::BIGINT AS cents
FROM deployments
WHERE deployment_date BETWEEN DATE '2024-07-20' AND DATE '2026-01-20'
