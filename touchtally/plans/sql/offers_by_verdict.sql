SELECT DISTINCT offer_partitions.*, verdict
FROM offer_partitions JOIN {{partition_overlap}} USING (feed)
WHERE CASE verdict
    WHEN 'SNAPSHOT' THEN effect_date = DATE '2026-01-20'
    WHEN 'APPEND' THEN effect_date <= DATE '2026-01-20'
        AND DATE '2026-01-20' BETWEEN treatment_start_date AND coalesce(treatment_end_date, DATE 'infinity')
END
