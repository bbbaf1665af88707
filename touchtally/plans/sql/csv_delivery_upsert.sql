WITH winners AS (
    SELECT unnest(arg_max(deployment, (file_name, line_no)))
    FROM {{parsed_lines}}
    WHERE width = 14 AND has_valid_values AND deployment.tactic_id IS NOT NULL
    GROUP BY deployment.tactic_id
)
SELECT *, 'kept' AS change_type FROM deployments ANTI JOIN winners USING (tactic_id)
UNION ALL
SELECT *, 'replaced' FROM winners SEMI JOIN deployments USING (tactic_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN deployments USING (tactic_id)
