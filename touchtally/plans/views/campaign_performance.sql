WITH contacts AS (
    SELECT tactic_id, client_id,
        xxhash64(
            campaign_id, campaign_name, channel, offer_type,
            isnull(campaign_id), isnull(campaign_name), isnull(channel), isnull(offer_type)
        ) AS fingerprint,
        struct(
            struct(campaign_id, campaign_name, channel, offer_type) AS labels, response_flag, conversion_flag, cents,
            if(response_flag = 1, datediff(response_date, deployment_date), NULL) AS response_days,
            if(conversion_flag = 1, datediff(conversion_date, deployment_date), NULL) AS conversion_days
        ) AS facts
    FROM in_period
), entries AS (
    -- An id travels with just a fingerprint of its labels, and contacts with equal facts travel as one row.
    SELECT fingerprint, tactic_id, client_id, facts, count(*) AS copies
    FROM contacts
    GROUP BY GROUPING SETS ((fingerprint, tactic_id), (fingerprint, client_id), (fingerprint, facts))
), sums AS (
    SELECT fingerprint, labels,
        count(tactic_id) AS tactics,
        count(client_id) AS clients,
        sum(copies) AS contacts,
        sum(copies * response_flag) AS total_responses,
        sum(copies * conversion_flag) AS total_conversions,
        sum(copies * cents) AS cents,
        sum(copies) FILTER (WHERE cents IS NOT NULL) AS revenue_values,
        sum(copies * response_days) AS response_days,
        sum(copies) FILTER (WHERE response_days IS NOT NULL) AS dated_responses,
        sum(copies * conversion_days) AS conversion_days,
        sum(copies) FILTER (WHERE conversion_days IS NOT NULL) AS dated_conversions
    FROM (SELECT *, facts.* FROM entries)
    GROUP BY fingerprint, labels
), totals AS (
    SELECT *,
        sum(tactics) OVER alike AS total_deployments,
        sum(clients) OVER alike AS unique_clients,
        count(labels) OVER alike AS sharing
    FROM sums
    WINDOW alike AS (PARTITION BY fingerprint)
)
SELECT labels.*, total_deployments, unique_clients, total_responses, total_conversions,
    cents / 100 AS total_revenue,
    round(10000 * total_responses / contacts) / 100 AS response_rate,
    round(10000 * total_conversions / contacts) / 100 AS conversion_rate,
    round(try_divide(10000 * total_conversions, total_responses)) / 100 AS response_to_conversion_rate,
    round(try_divide(cents, revenue_values)) / 100 AS avg_revenue_per_deployment,
    round(try_divide(cents, unique_clients)) / 100 AS revenue_per_client,
    round(try_divide(10 * response_days, dated_responses)) / 10 AS avg_days_to_response,
    round(try_divide(10 * conversion_days, dated_conversions)) / 10 AS avg_days_to_conversion
FROM totals
WHERE labels IS NOT NULL AND if(sharing = 1, true, raise_error('two groups share a fingerprint'))
