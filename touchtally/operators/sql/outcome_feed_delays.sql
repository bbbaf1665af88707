WITH delays AS (
    SELECT outcome_type, strftime(make_timestamp(min(epoch_us(received_time))), '%Y-%m') AS year_month,
        greatest(ceil((min(epoch_us(received_time)) - epoch_us(event_time)) / 3600000000), 0)::BIGINT AS hours
    FROM outcome_events
    WHERE event_time IS NOT NULL
    GROUP BY event_id, outcome_type, event_time
), ordered AS (
    SELECT year_month, outcome_type, count(*) AS events, list(hours ORDER BY hours) AS hours FROM delays GROUP BY ALL
)
SELECT year_month, outcome_type, events,
    hours[(events * 50 + 99) // 100] AS p50_hours,
    hours[(events * 90 + 99) // 100] AS p90_hours,
    hours[(events * 99 + 99) // 100] AS p99_hours,
    hours[events] AS max_hours
FROM ordered
