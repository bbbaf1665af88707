-- Every recent deployment once per trailing window.
SELECT *,
    unnest([30, 60, 90]) AS window_days,
    unnest([contacts_last_30d, contacts_last_60d, contacts_last_90d]) AS contacts
FROM {{recent_frequencies}}
