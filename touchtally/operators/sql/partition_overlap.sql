SELECT feed,
    coalesce(sum(changes.rows_new), 0)::BIGINT AS rows_new,
    coalesce(sum(changes.rows_old), 0)::BIGINT AS rows_old,
    count(*) FILTER (presence = 'both') AS overlap,
    count(*) FILTER (presence = 'only_in_new') AS only_in_new,
    count(*) FILTER (presence = 'only_in_old') AS only_in_old,
    if(overlap = 0, 'APPEND', if(only_in_new > 0, 'SNAPSHOT', 'INCONCLUSIVE')) AS verdict
FROM (SELECT DISTINCT feed FROM offer_partitions) LEFT JOIN {{partition_key_changes}} changes USING (feed)
GROUP BY feed
