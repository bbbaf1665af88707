WITH numbered AS (
    SELECT campaign_id, date_trunc('week', deployment_date)::DATE AS week_start,
        row_number() OVER (PARTITION BY client_id, campaign_id ORDER BY deployment_date) AS nth
    FROM {{known_client_deployments}}
)
SELECT campaign_id, week_start,
    count(*) AS deployments,
    count(*) FILTER (nth = 1) AS new_clients,
    (sum(count(*) FILTER (nth = 1)) OVER so_far)::BIGINT AS reach_1_plus,
    (sum(count(*) FILTER (nth = 2)) OVER so_far)::BIGINT AS reach_2_plus,
    (sum(count(*) FILTER (nth = 3)) OVER so_far)::BIGINT AS reach_3_plus
FROM numbered
GROUP BY campaign_id, week_start
WINDOW so_far AS (PARTITION BY campaign_id ORDER BY week_start)
