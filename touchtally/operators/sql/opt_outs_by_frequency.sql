WITH marked AS (
    SELECT *, EXISTS (
        FROM outcome_events AS events
        WHERE outcome_type = 'opt_out'
            AND events.tactic_id = contacts.tactic_id AND events.client_id = contacts.client_id
    ) AS opted_out
    FROM {{recent_frequencies}} AS contacts
    WHERE client_id IS NOT NULL
)
SELECT channel, contacts_last_30d,
    count(*) AS deployments,
    count(*) FILTER (opted_out) AS opt_outs,
    count(*) FILTER (conversion_flag = 1) AS conversions,
    100 * opt_outs / count(*) AS opt_out_rate,
    conversions / nullif(opt_outs, 0) AS conversions_per_opt_out
FROM marked
GROUP BY channel, contacts_last_30d
HAVING count(*) >= 100
