-- Per-licence counters over every raw row with a licence number.
SELECT upper(trim(licenseno)) AS license_no, count(*) AS n_rows, count(DISTINCT resultdttm) AS n_inspections,
    count(*) FILTER (WHERE upper(result) IN ('FAIL', 'FAILED', 'REJECTED', 'HE_FAIL')) AS n_fail_rows,
    max(resultdttm) AS last_result_at
FROM health_inspections WHERE licenseno IS NOT NULL GROUP BY 1
