WITH snapshots AS (
    SELECT * FROM offer_partitions WHERE feed = 'eligibility'
), contacts AS (
    SELECT row_number() OVER () AS id, tactic_id, client_id, campaign_id, deployment_date,
        (SELECT max(effect_date) FROM snapshots WHERE effect_date <= deployment_date) AS snapshot_date
    FROM {{recent_deployments}}
)
SELECT tactic_id, client_id, contacts.campaign_id, deployment_date, snapshot_date,
    count(DISTINCT offr_id) AS offers, max(offer_status) AS offer_status
FROM contacts LEFT JOIN snapshots
    ON effect_date = snapshot_date AND clnt_id = client_id AND snapshots.campaign_id = contacts.campaign_id
GROUP BY id, tactic_id, client_id, contacts.campaign_id, deployment_date, snapshot_date
