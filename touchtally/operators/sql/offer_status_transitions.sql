WITH history AS MATERIALIZED (FROM {{offer_status_history}})
SELECT earlier.offer_status,
    CASE WHEN earlier.valid_to IS NULL THEN 'open' WHEN later.valid_from IS NULL THEN 'dropped' ELSE 'changed' END
        AS ending,
    later.offer_status AS next_status,
    count(*) AS periods,
    avg(earlier.load_days) AS avg_load_days,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY earlier.offer_status) AS share_pct
FROM history AS earlier LEFT JOIN history AS later
    ON later.valid_from = earlier.valid_to
    AND later.clnt_id IS NOT DISTINCT FROM earlier.clnt_id AND later.offr_id IS NOT DISTINCT FROM earlier.offr_id
GROUP BY earlier.offer_status, ending, later.offer_status
