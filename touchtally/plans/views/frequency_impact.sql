WITH clients AS (
    SELECT client_id, contacts_last_30d, {summed_measures} FROM ({channel_days}) GROUP BY client_id, contacts_last_30d
), levels AS (
    SELECT contacts_last_30d, count(client_id) AS unique_clients, {summed_measures}
    FROM clients
    GROUP BY contacts_last_30d
), spreads AS (
    SELECT *,
        if(huge_cents_squared IS NULL, double(try_subtract(
            try_multiply(revenue_values, zeroifnull(cents_squared)),
            try_multiply(try_cast(cents AS decimal(38, 0)), try_cast(cents AS decimal(38, 0)))
        )), NULL) AS exact_spread,
        abs(revenue_values * (zeroifnull(cents_squared) + zeroifnull(huge_cents_squared)) - cents * cents) AS spread
    FROM levels
)
SELECT contacts_last_30d,
    contacts AS deployment_count,
    unique_clients,
    round(try_divide(10000 * response_sum, response_values)) / 100 AS avg_response_rate,
    round(try_divide(10000 * conversion_sum, conversion_values)) / 100 AS avg_conversion_rate,
    round(try_divide(cents, revenue_values)) / 100 AS avg_revenue,
    round(sqrt(try_divide(coalesce(exact_spread, spread), double(revenue_values) * (revenue_values - 1)))) / 100
        AS revenue_stddev,
    CASE
        WHEN contacts >= {scoring.HIGH_CONFIDENCE_ROWS} THEN 'High'
        WHEN contacts >= {scoring.MEDIUM_CONFIDENCE_ROWS} THEN 'Medium'
        ELSE 'Low'
    END AS confidence_level
FROM spreads
WHERE contacts >= {frequency.MIN_SAMPLE}
