WITH listed AS (
    SELECT * FROM offer_partitions WHERE feed = 'suppression'
), contacts AS (
    SELECT *, (SELECT max(effect_date) FROM listed WHERE effect_date <= deployment_date) AS snapshot_date
    FROM {{recent_deployments}}
), checked AS (
    SELECT *,
        EXISTS (FROM listed WHERE effect_date = snapshot_date AND clnt_id = client_id) AS is_breach,
        EXISTS (
            FROM listed
            WHERE effect_date = snapshot_date AND clnt_id = client_id AND listed.campaign_id = contacts.campaign_id
        ) AS is_same_campaign
    FROM contacts
    WHERE snapshot_date IS NOT NULL
)
SELECT campaign_id,
    count(*) AS checked_deployments,
    count(*) FILTER (is_breach) AS breaches,
    count(*) FILTER (is_same_campaign) AS same_campaign_breaches,
    count(DISTINCT client_id) FILTER (is_breach) AS affected_clients,
    max(deployment_date) FILTER (is_breach) AS last_breach_date
FROM checked
GROUP BY campaign_id
