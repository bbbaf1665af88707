WITH latest AS {{latest_outcomes}},
merged AS (
    SELECT d AS given,
        d.* REPLACE (
            if(r.event_id IS NULL, response_flag, 1) AS response_flag,
            coalesce(r.event_date, response_date) AS response_date,
            if(c.event_id IS NULL, conversion_flag, 1) AS conversion_flag,
            coalesce(c.event_date, conversion_date) AS conversion_date,
            coalesce(c.revenue, d.revenue) AS revenue
        )
    FROM deployments d
    LEFT JOIN latest r ON r.tactic_id = d.tactic_id AND r.outcome_type = 'response'
    LEFT JOIN latest c ON c.tactic_id = d.tactic_id AND c.outcome_type = 'conversion'
)
SELECT * EXCLUDE given,
    (response_flag, response_date, conversion_flag, conversion_date, revenue) IS DISTINCT FROM (
        given.response_flag, given.response_date, given.conversion_flag, given.conversion_date, given.revenue
    ) AS changed
FROM merged
