-- Runs of consecutive inspections of a licence that record the same violation code.
WITH findings AS (
    SELECT DISTINCT upper(trim(licenseno)) AS license_no, resultdttm::DATE AS day, violation
    FROM health_inspections
    WHERE upper(licstatus) = 'ACTIVE' AND licenseno IS NOT NULL AND resultdttm IS NOT NULL
),
visits AS (
    SELECT license_no, day, row_number() OVER (PARTITION BY license_no ORDER BY day) AS visit,
        count(*) OVER (PARTITION BY license_no) AS latest
    FROM (SELECT DISTINCT license_no, day FROM findings)
),
runs AS (
    SELECT license_no, violation, count(*) AS length, min(day) AS run_start, max(day) AS run_end,
        max(visit) = any_value(latest) AS goes_on
    FROM (
        SELECT *, visit - row_number() OVER (PARTITION BY license_no, violation ORDER BY visit) AS run
        FROM findings JOIN visits USING (license_no, day)
        WHERE violation IS NOT NULL
    )
    GROUP BY license_no, violation, run
)
SELECT license_no, violation AS violation_code,
    max(length)::INTEGER AS longest_run,
    arg_max(run_start, (length, run_end)) AS run_start,
    arg_max(run_end, (length, run_end)) AS run_end,
    coalesce(max(length) FILTER (goes_on), 0)::INTEGER AS current_run,
    sum(length)::BIGINT AS n_inspections
FROM runs
GROUP BY license_no, violation
HAVING max(length) >= 2
