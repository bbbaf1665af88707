-- The last recorded event of each tactic id and type.
SELECT DISTINCT ON (tactic_id, outcome_type) *, make_timestamp(epoch_us(event_time))::DATE AS event_date
FROM outcome_events
WHERE tactic_id IS NOT NULL AND event_time IS NOT NULL AND outcome_type IN ('response', 'conversion')
ORDER BY tactic_id, outcome_type, event_id DESC, received_time DESC, event_time DESC, revenue DESC
