WITH contacts AS (
    SELECT tactic_id, strftime(min(deployment_date), '%Y-%m') AS year_month, true AS is_known
    FROM deployments
    GROUP BY tactic_id
), stored AS (
    SELECT tactic_id, 'response' AS outcome, max(response_date) AS day, NULL AS cents, true AS in_table
    FROM deployments WHERE response_flag = 1 GROUP BY tactic_id
    UNION ALL
    SELECT tactic_id, 'conversion', max(conversion_date), max(round(revenue * 100)), true
    FROM deployments WHERE conversion_flag = 1 GROUP BY tactic_id
), reported AS (
    SELECT tactic_id, outcome_type AS outcome, make_timestamp(epoch_us(event_time))::DATE AS day,
        if(outcome_type = 'conversion', round(revenue * 100), NULL) AS cents
    FROM {{latest_outcomes}}
)
SELECT year_month, outcome,
    CASE
        WHEN reported.day IS NULL THEN 'only_in_table'
        WHEN is_known IS NULL THEN 'unknown_contact'
        WHEN in_table IS NULL THEN 'only_in_feed'
        WHEN reported.day IS DISTINCT FROM stored.day THEN 'other_date'
        WHEN reported.cents IS NOT NULL AND reported.cents IS DISTINCT FROM stored.cents THEN 'other_amount'
        ELSE 'agreed'
    END AS finding,
    count(*) AS tactics,
    coalesce(sum(stored.cents), 0) / 100 AS table_revenue,
    coalesce(sum(reported.cents), 0) / 100 AS feed_revenue
FROM stored FULL JOIN reported USING (tactic_id, outcome) LEFT JOIN contacts USING (tactic_id)
WHERE tactic_id IS NOT NULL
GROUP BY ALL
