-- Every deployment with the status that the load gives it.
WITH checked AS (
    SELECT *,
        CASE
            WHEN tactic_id IS NULL OR client_id IS NULL OR campaign_id IS NULL OR deployment_date IS NULL
                THEN 'missing_key'
            WHEN coalesce(response_flag, 2) NOT IN (0, 1) OR coalesce(conversion_flag, 2) NOT IN (0, 1)
                THEN 'bad_flag'
            WHEN (response_flag = 1) <> (response_date IS NOT NULL)
                OR (conversion_flag = 1) <> (conversion_date IS NOT NULL)
                OR least(response_date, conversion_date) < deployment_date
                THEN 'bad_outcome_date'
        END AS defect
    FROM deployments
), ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY defect, tactic_id
            ORDER BY conversion_flag DESC, response_flag DESC, deployment_date DESC, revenue DESC
        ) AS place
    FROM checked
)
SELECT * EXCLUDE (defect, place), coalesce(defect, if(place = 1, 'loaded', 'duplicate')) AS status
FROM ranked
