WITH treated AS (
    SELECT offr_id,
        bool_or(outcome_type = 'response') AS has_response,
        bool_or(outcome_type = 'conversion') AS has_conversion
    FROM offer_partitions LEFT JOIN outcome_events
        ON client_id = clnt_id
        AND make_timestamp(epoch_us(event_time))::DATE
            BETWEEN treatment_start_date AND coalesce(treatment_end_date, DATE 'infinity')
    WHERE feed = 'treatments' AND clnt_id IS NOT NULL AND treatment_start_date IS NOT NULL
    GROUP BY clnt_id, offr_id, treatment_start_date, treatment_end_date
)
SELECT offr_id,
    count(*) AS treatments,
    count(*) FILTER (has_response) AS responded,
    count(*) FILTER (has_conversion) AS converted,
    100 * converted / treatments AS conversion_rate
FROM treated
GROUP BY offr_id
