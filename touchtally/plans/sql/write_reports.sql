SELECT 'campaign_performance' AS output_name,
    count(*) AS row_count,
    coalesce(sum(total_deployments), 0)::BIGINT AS deployments,
    sum(round(total_revenue * 100)) / 100 AS total_revenue
FROM {{campaign_performance_raw}}
UNION ALL
SELECT 'frequency_impact', count(*), coalesce(sum(deployments_count), 0)::BIGINT, NULL
FROM {{frequency_impact_raw}}
UNION ALL
SELECT 'client_engagement', count(*), coalesce(sum(total_contacts), 0)::BIGINT,
    sum(round(total_revenue * 100)) / 100
FROM {{client_engagement_raw}}
UNION ALL
SELECT 'optimal_frequency', count(*), coalesce(sum(sample_size), 0)::BIGINT, NULL
FROM {{optimal_frequency_raw}}
UNION ALL
SELECT 'monthly_trends', count(*), coalesce(sum(deployments), 0)::BIGINT, sum(round(total_revenue * 100)) / 100
FROM {{monthly_trends_raw}}
