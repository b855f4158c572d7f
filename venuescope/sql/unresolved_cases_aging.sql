-- uses: stage_sanitary_cases
-- Unresolved second-city cases with age and worst severity.
SELECT inspection_id, min(establishment_name) AS establishment_name, min(case_open_date) AS open_date,
    CAST(date_diff('day', min(case_open_date), DATE '2026-12-01') AS INTEGER) AS days_open,
    count(DISTINCT code_number) AS n_codes, max(violation_severity_score) AS max_severity_score,
    coalesce(date_diff('day', min(case_open_date), DATE '2026-12-01') > 90, false) AS overdue
FROM stage_sanitary_cases GROUP BY inspection_id HAVING NOT bool_or(is_resolved)
