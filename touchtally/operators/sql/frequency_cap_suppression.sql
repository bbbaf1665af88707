WITH RECURSIVE plans AS (
    SELECT client_id, deployment_date, count(*) AS planned,
        row_number() OVER (PARTITION BY client_id ORDER BY deployment_date) AS step
    FROM deployments
    WHERE client_id IS NOT NULL AND deployment_date IS NOT NULL
    GROUP BY client_id, deployment_date
), decided AS (
    SELECT *, least(planned, 3) AS allowed, repeat([deployment_date], least(planned, 3)) AS sent
    FROM plans
    WHERE step = 1
    UNION ALL
    SELECT client_id, deployment_date, planned, step, granted, sent || repeat([deployment_date], granted)
    FROM (
        SELECT plans.*, sent,
            least(plans.planned, 3 - len([d FOR d IN sent IF d >= plans.deployment_date - 30])) AS granted
        FROM decided JOIN plans ON plans.client_id = decided.client_id AND plans.step = decided.step + 1
    )
)
SELECT client_id, deployment_date, planned, allowed, planned - allowed AS suppressed FROM decided
