WITH trials AS (
    SELECT DISTINCT *
    FROM contact_trials
    WHERE client_id IS NOT NULL AND assigned_date IS NOT NULL
        AND arm IN ('sent', 'withheld') AND conversion_flag IN (0, 1)
), described AS (
    SELECT *, (
        SELECT count(*) FROM deployments
        WHERE deployments.client_id = trials.client_id AND assigned_date - deployment_date BETWEEN 1 AND 30
    ) AS prior_contacts
    FROM trials
), arms AS (
    SELECT channel, prior_contacts,
        count(*) FILTER (arm = 'sent') AS sent,
        count(*) FILTER (arm = 'withheld') AS withheld,
        avg(conversion_flag) FILTER (arm = 'sent') AS p,
        avg(conversion_flag) FILTER (arm = 'withheld') AS q,
        avg(coalesce(revenue, 0)) FILTER (arm = 'sent') - avg(coalesce(revenue, 0)) FILTER (arm = 'withheld')
            AS revenue_lift
    FROM described
    GROUP BY channel, prior_contacts
    HAVING count(*) >= 100 AND sent > 0 AND withheld > 0
)
SELECT channel, prior_contacts, sent, withheld,
    p - q AS conversion_lift,
    sqrt(p * (1 - p) / sent + q * (1 - q) / withheld) AS std_error,
    revenue_lift,
    revenue_lift - (
        SELECT max(cost_per_contact) FROM channel_capacity
        WHERE channel_capacity.channel = arms.channel AND period_start = DATE '2026-01-21'
    ) AS net_return
FROM arms
