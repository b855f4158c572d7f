-- Freshness of the two inspection sources at 2026-12-01 00:00:00.
WITH m AS (
    SELECT 'health_inspections' AS source_table, max(resultdttm) AS max_loaded FROM health_inspections
    UNION ALL
    SELECT 'sanitary_cases', max(load_timestamp) FROM sanitary_cases
)
SELECT source_table, max_loaded,
    (epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(max_loaded)) / 86400e6 AS age_days,
    CASE WHEN max_loaded IS NULL THEN 'ERROR'
         WHEN (epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(max_loaded)) / 86400e6 > 14 THEN 'ERROR'
         WHEN (epoch_us(TIMESTAMP '2026-12-01 00:00:00') - epoch_us(max_loaded)) / 86400e6 > 7 THEN 'WARN'
         ELSE 'PASS' END AS status
FROM m
