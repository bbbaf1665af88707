SELECT status,
    strftime(deployment_date, '%Y-%m') AS year_month,
    count(*) AS row_count,
    coalesce(sum(round(revenue * 100)), 0) / 100 AS total_revenue
FROM {{validated_rows}}
GROUP BY status, year_month
