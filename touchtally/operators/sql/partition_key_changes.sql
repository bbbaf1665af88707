SELECT feed, clnt_id, offr_id,
    CASE
        WHEN count(DISTINCT effect_date) = 2 THEN 'both'
        WHEN max(effect_date) = DATE '2026-01-20' THEN 'only_in_new'
        ELSE 'only_in_old'
    END AS presence,
    count(*) FILTER (effect_date = DATE '2026-01-20') AS rows_new,
    count(*) FILTER (effect_date = DATE '2026-01-19') AS rows_old
FROM offer_partitions
WHERE effect_date IN (DATE '2026-01-20', DATE '2026-01-19')
GROUP BY feed, clnt_id, offr_id
