-- uses: stage_health_inspections
-- Frequency of first-city violation codes.
SELECT violation_code, count(*) AS n_rows, count(DISTINCT license_no) AS n_licences,
    count(DISTINCT (license_no, inspection_date)) AS n_inspections,
    count(*) FILTER (WHERE violation_severity = 'HIGH') AS n_high,
    max(violation_severity_score) AS max_severity_score, min(inspection_date) AS first_date, max(inspection_date) AS last_date
FROM stage_health_inspections GROUP BY violation_code
