WITH states AS (
    SELECT clnt_id, offr_id, effect_date, max(offer_status) AS offer_status,
        dense_rank() OVER (ORDER BY effect_date) AS load_number
    FROM offer_partitions
    WHERE feed = 'eligibility'
    GROUP BY clnt_id, offr_id, effect_date
), marked AS (
    SELECT *,
        lag(load_number) OVER history IS DISTINCT FROM load_number - 1
            OR lag(offer_status) OVER history IS DISTINCT FROM offer_status AS opens
    FROM states
    WINDOW history AS (PARTITION BY clnt_id, offr_id ORDER BY effect_date)
), periods AS (
    SELECT clnt_id, offr_id, offer_status,
        min(effect_date) AS valid_from, max(effect_date) AS last_day, count(*)::INTEGER AS load_days
    FROM (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY clnt_id, offr_id ORDER BY effect_date) AS run
        FROM marked
    )
    GROUP BY clnt_id, offr_id, offer_status, run
)
SELECT clnt_id, offr_id, offer_status, valid_from,
    (SELECT min(effect_date) FROM states WHERE effect_date > last_day) AS valid_to,
    load_days
FROM periods
