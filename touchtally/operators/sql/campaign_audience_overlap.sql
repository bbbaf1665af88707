WITH touches AS (
    SELECT DISTINCT client_id, campaign_id, deployment_date
    FROM {{known_client_deployments}}
    WHERE campaign_id IS NOT NULL
), audiences AS (
    SELECT campaign_id, count(DISTINCT client_id) AS clients FROM touches GROUP BY campaign_id
), pairs AS (
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
        count(DISTINCT a.client_id) AS shared_clients,
        count(DISTINCT a.client_id) FILTER (abs(a.deployment_date - b.deployment_date) <= 7)
            AS colliding_clients
    FROM touches a JOIN touches b ON a.client_id = b.client_id AND a.campaign_id < b.campaign_id
    GROUP BY campaign_a, campaign_b
)
SELECT campaign_a, campaign_b, a.clients AS clients_a, b.clients AS clients_b,
    shared_clients, colliding_clients,
    shared_clients / (a.clients + b.clients - shared_clients) AS jaccard
FROM pairs
JOIN audiences a ON a.campaign_id = campaign_a
JOIN audiences b ON b.campaign_id = campaign_b
