-- uses: attribute_recommend, classify_requests, best_draft_per_request
-- Requests per day by outcome.
WITH outcomes AS (
    SELECT r.asked_at::DATE AS request_date, b.best_score, b.passed,
        CASE WHEN c.verdict <> 'valid' THEN 'rejected'
             WHEN r.request_id NOT IN (SELECT request_id FROM attribute_recommend) THEN 'no_venue'
             WHEN b.request_id IS NULL THEN 'no_draft' ELSE 'answered' END AS outcome
    FROM search_requests r JOIN classify_requests c USING (request_id) LEFT JOIN best_draft_per_request b USING (request_id)
)
SELECT request_date, count(*) AS n_requests,
    count(*) FILTER (outcome = 'rejected') AS n_rejected, count(*) FILTER (outcome = 'no_venue') AS n_no_venue,
    count(*) FILTER (outcome = 'no_draft') AS n_no_draft, count(*) FILTER (outcome = 'answered') AS n_answered,
    count(*) FILTER (outcome = 'answered' AND passed) AS n_passed,
    100.0::DOUBLE * count(*) FILTER (outcome = 'answered') / count(*) AS success_pct,
    avg(best_score) FILTER (outcome = 'answered') AS mean_best_score
FROM outcomes GROUP BY request_date
