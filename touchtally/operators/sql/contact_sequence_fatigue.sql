WITH numbered AS (
    SELECT *,
        (dense_rank() OVER (PARTITION BY client_id, campaign_id ORDER BY deployment_date))::INTEGER
            AS touch_number
    FROM {{known_client_deployments}}
), touches AS (
    SELECT campaign_id, touch_number,
        count(*) AS deployments,
        count(DISTINCT client_id) AS clients,
        count(*) FILTER (response_flag = 1) AS responses,
        100 * responses / count(*) AS response_rate
    FROM numbered
    GROUP BY campaign_id, touch_number
)
SELECT touches.*, touches.response_rate / nullif(opening.response_rate, 0) AS response_index
FROM touches JOIN touches opening
    ON touches.campaign_id IS NOT DISTINCT FROM opening.campaign_id AND opening.touch_number = 1
