WITH keys AS (
    SELECT DISTINCT feed, effect_date, [clnt_id, offr_id] AS key FROM offer_partitions
), loads AS (
    SELECT feed, effect_date, count(*) AS row_count, count(DISTINCT [clnt_id, offr_id]) AS key_count
    FROM offer_partitions
    GROUP BY feed, effect_date
), compared AS (
    SELECT n.feed, n.effect_date, o.effect_date AS previous_date,
        n.row_count AS rows_new, o.row_count AS rows_old, n.key_count AS keys_new, o.key_count AS keys_old,
        (
            SELECT count(*) FROM (
                SELECT key FROM keys WHERE keys.feed = n.feed AND keys.effect_date = n.effect_date
                INTERSECT
                SELECT key FROM keys WHERE keys.feed = n.feed AND keys.effect_date = o.effect_date
            )
        ) AS overlap
    FROM loads n ASOF JOIN loads o ON n.feed = o.feed AND n.effect_date > o.effect_date
)
SELECT feed, effect_date, previous_date, (effect_date - previous_date - 1)::INTEGER AS missing_days,
    rows_new, rows_old, overlap, keys_new - overlap AS only_in_new, keys_old - overlap AS only_in_old,
    if(overlap = 0, 'APPEND', if(only_in_new > 0, 'SNAPSHOT', 'INCONCLUSIVE')) AS verdict
FROM compared
