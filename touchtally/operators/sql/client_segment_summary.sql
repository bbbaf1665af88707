SELECT client_segment,
    count(*) AS clients,
    sum(total_contacts)::BIGINT AS contacts,
    coalesce(sum(round(total_revenue * 100)), 0) / 100 AS total_revenue,
    100 * count(*) / sum(count(*)) OVER () AS client_share_pct,
    100 * sum(total_contacts) / sum(sum(total_contacts)) OVER () AS contact_share_pct
FROM {{client_engagement}}
WHERE client_id IS NOT NULL
GROUP BY client_segment
