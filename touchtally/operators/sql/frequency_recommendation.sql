SELECT 'Optimal Contact Frequency by Channel' AS report_section,
    channel, contacts_last_30d AS optimal_contacts_per_30d,
    response_rate, conversion_rate, avg_revenue, sample_size
FROM {{optimal_frequency}}
WHERE revenue_rank = 1
