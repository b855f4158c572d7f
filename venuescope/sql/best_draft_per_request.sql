-- uses: parse_draft_grades
-- Best draft per request up to the first passing iteration (threshold 8).
WITH it AS (SELECT request_id, iteration, max(score) AS score FROM parse_draft_grades GROUP BY request_id, iteration),
stop AS (SELECT request_id, min(iteration) FILTER (WHERE score >= 8) AS s FROM it GROUP BY request_id),
considered AS (SELECT it.* FROM it JOIN stop USING (request_id) WHERE stop.s IS NULL OR it.iteration <= stop.s)
SELECT request_id, arg_max(iteration, (score, -iteration))::INTEGER AS best_iteration,
    max(score)::INTEGER AS best_score, count(*)::INTEGER AS iterations_used, max(score) >= 8 AS passed
FROM considered GROUP BY request_id
