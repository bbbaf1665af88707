SELECT coalesce(d.campaign_id, c.campaign_id) AS campaign_id,
    bool_or(c.campaign_id IS NOT NULL) AS is_listed,
    count(is_deployment) AS deployments,
    count(DISTINCT d.campaign_name) AS distinct_names,
    count(*) FILTER (d.campaign_name <> c.campaign_name) AS wrong_name_rows,
    count(*) FILTER (deployment_date < start_date) AS early_rows,
    count(*) FILTER (deployment_date > end_date) AS late_rows
FROM (SELECT *, true AS is_deployment FROM deployments) d FULL JOIN campaigns c ON d.campaign_id = c.campaign_id
GROUP BY 1
