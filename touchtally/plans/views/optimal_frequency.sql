WITH levels AS (
    SELECT channel, contacts_last_30d, {summed_measures} FROM ({channel_days}) GROUP BY channel, contacts_last_30d
), compared AS (
    SELECT *,
        double(conversion_sum) * first(conversion_values) OVER from_lowest AS own,
        double(conversion_values) * first(conversion_sum) OVER from_lowest AS baseline
    FROM levels
    WHERE contacts >= {frequency.MIN_CHANNEL_SAMPLE}
    WINDOW from_lowest AS (PARTITION BY channel ORDER BY contacts_last_30d)
)
SELECT channel, contacts_last_30d,
    contacts AS sample_size,
    round(try_divide(10000 * response_sum, response_values)) / 100 AS response_rate,
    round(try_divide(10000 * conversion_sum, conversion_values)) / 100 AS conversion_rate,
    round(try_divide(cents, revenue_values)) / 100 AS avg_revenue,
    round(try_divide(10000 * (own - baseline), baseline)) / 100 AS conversion_lift_pct,
    rank() OVER (PARTITION BY channel ORDER BY try_divide(cents, revenue_values) DESC NULLS LAST) AS revenue_rank
FROM compared
