WITH exported AS (
    SELECT row_number() OVER () AS id, file_name, unnest(deployment) FROM {{parsed_lines}} WHERE is_data
), compared AS (
    SELECT id, file_name, s.tactic_id IS NOT NULL AS same_id,
        same_id AND (e.client_id, e.campaign_id, e.campaign_name, e.deployment_date)
                IS NOT DISTINCT FROM (s.client_id, s.campaign_id, s.campaign_name, s.deployment_date)
            AND (e.channel, e.creative_id, e.segment, e.offer_type)
                IS NOT DISTINCT FROM (s.channel, s.creative_id, s.segment, s.offer_type) AS same_contact,
        same_contact AND (e.response_flag, e.response_date, e.conversion_flag, e.conversion_date, e.revenue)
            IS NOT DISTINCT FROM (s.response_flag, s.response_date, s.conversion_flag, s.conversion_date, s.revenue)
            AS same_row
    FROM exported AS e LEFT JOIN deployments AS s ON e.tactic_id = s.tactic_id
), closest AS (
    SELECT id, file_name, max(same_id::INTEGER + same_contact::INTEGER + same_row::INTEGER) AS depth
    FROM compared
    GROUP BY ALL
)
SELECT file_name,
    count(*) AS row_count,
    count(*) FILTER (depth = 3) AS identical,
    count(*) FILTER (depth = 2) AS other_outcome,
    count(*) FILTER (depth = 1) AS other_contact,
    count(*) FILTER (depth = 0) AS not_in_table
FROM closest
GROUP BY file_name
