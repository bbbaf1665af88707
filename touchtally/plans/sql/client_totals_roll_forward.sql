WITH windows (name, first_day, last_day) AS (
    VALUES ('old', DATE '2024-06-20', DATE '2025-12-20'), ('new', DATE '2024-07-20', DATE '2026-01-20')
), totals AS (
    SELECT name, client_id,
        {
            total_contacts: count(*),
            total_responses: count(*) FILTER (response_flag = 1),
            total_conversions: count(*) FILTER (conversion_flag = 1),
            total_revenue: coalesce(sum(round(revenue * 100)), 0) / 100,
            first_contact_date: min(deployment_date),
            last_contact_date: max(deployment_date)
        } AS figures
    FROM deployments JOIN windows ON deployment_date BETWEEN first_day AND last_day
    WHERE client_id IS NOT NULL
    GROUP BY name, client_id
)
SELECT client_id,
    CASE
        WHEN o.figures IS NULL THEN 'inserted'
        WHEN n.figures IS NULL THEN 'deleted'
        WHEN o.figures = n.figures THEN 'unchanged'
        ELSE 'updated'
    END AS change_type,
    unnest(n.figures)
FROM (FROM totals WHERE name = 'old') o FULL JOIN (FROM totals WHERE name = 'new') n USING (client_id)
