WITH upserted AS MATERIALIZED (
    SELECT * EXCLUDE change_type FROM {{csv_delivery_upsert}}
), with_outcomes AS MATERIALIZED (
    WITH deployments AS (FROM upserted) SELECT * EXCLUDE changed FROM {{late_outcome_merge}}
), clean AS (
    WITH deployments AS (FROM with_outcomes)
    SELECT * EXCLUDE status FROM {{validated_rows}} WHERE status = 'loaded'
), stages AS (
    SELECT 'given' AS stage, * FROM deployments
    UNION ALL SELECT 'upserted', * FROM upserted
    UNION ALL SELECT 'merged', * FROM with_outcomes
    UNION ALL SELECT 'clean', * FROM clean
)
SELECT stage,
    strftime(deployment_date, '%Y-%m') AS year_month,
    count(*) AS row_count,
    count(*) FILTER (response_flag = 1) AS responses,
    count(*) FILTER (conversion_flag = 1) AS conversions,
    coalesce(sum(round(revenue * 100)), 0) / 100 AS total_revenue
FROM stages
GROUP BY stage, year_month
