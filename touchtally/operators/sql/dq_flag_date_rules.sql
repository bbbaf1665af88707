WITH broken AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (response_flag NOT IN (0, 1)) AS response_flag_invalid,
        count(*) FILTER (response_flag = 1 AND response_date IS NULL) AS response_without_date,
        count(response_date) FILTER (response_flag IS DISTINCT FROM 1) AS response_date_without_flag,
        count(*) FILTER (response_date < deployment_date) AS response_before_deployment,
        count(*) FILTER (conversion_flag NOT IN (0, 1)) AS conversion_flag_invalid,
        count(*) FILTER (conversion_flag = 1 AND conversion_date IS NULL) AS conversion_without_date,
        count(conversion_date) FILTER (conversion_flag IS DISTINCT FROM 1) AS conversion_date_without_flag,
        count(*) FILTER (conversion_date < deployment_date) AS conversion_before_deployment,
        count(*) FILTER (conversion_flag = 1 AND response_flag IS DISTINCT FROM 1)
            AS conversion_without_response,
        count(*) FILTER (revenue < 0) AS negative_revenue
    FROM deployments
)
SELECT rule_name, violations, total_rows
FROM (UNPIVOT broken ON COLUMNS(* EXCLUDE total_rows) INTO NAME rule_name VALUE violations)
