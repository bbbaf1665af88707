SELECT tactic_id, count(*) AS copies, count(DISTINCT d) AS versions, count(DISTINCT client_id) AS clients
FROM deployments d
WHERE tactic_id IS NOT NULL
GROUP BY tactic_id
HAVING copies > 1
