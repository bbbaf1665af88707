WITH labels AS (
    SELECT month, dimension, label, count(*) AS contacts
    FROM (
        SELECT date_trunc('month', deployment_date) AS month,
            unnest(['channel', 'segment', 'offer_type']) AS dimension, unnest([channel, segment, offer_type]) AS label
        FROM {{recent_deployments}}
    )
    GROUP BY ALL
), paired AS (
    SELECT strftime(coalesce(this.month, previous.month + INTERVAL 1 MONTH), '%Y-%m') AS year_month,
        coalesce(this.dimension, previous.dimension) AS dimension,
        coalesce(this.contacts, 0) AS now, coalesce(previous.contacts, 0) AS before
    FROM labels AS this FULL JOIN labels AS previous
        ON this.month = previous.month + INTERVAL 1 MONTH AND this.dimension = previous.dimension
        AND this.label IS NOT DISTINCT FROM previous.label
), shares AS (
    SELECT *, (now + 0.5) / sum(now + 0.5) OVER mix AS p, (before + 0.5) / sum(before + 0.5) OVER mix AS q
    FROM paired
    WINDOW mix AS (PARTITION BY year_month, dimension)
)
SELECT year_month, dimension,
    sum(now)::BIGINT AS deployments,
    sum(before)::BIGINT AS prev_month_deployments,
    count(*) FILTER (before = 0) AS new_labels,
    count(*) FILTER (now = 0) AS lost_labels,
    sum((p - q) * ln(p / q)) AS stability_index,
    CASE WHEN stability_index >= 0.25 THEN 'changed' WHEN stability_index >= 0.1 THEN 'shifting' ELSE 'stable' END
        AS finding
FROM shares
GROUP BY year_month, dimension
HAVING sum(now) > 0 AND sum(before) > 0
