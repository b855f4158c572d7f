-- Grade text to a 1..10 score with fallbacks; FEEDBACK tail.
WITH g AS (
    SELECT request_id, iteration, grade_text, trim(grade_text) AS t FROM draft_grades
), m AS (
    SELECT *,
        nullif(regexp_extract(t, '(?i)OVERALL\s*[:\-]\s*([0-9]{1,2})', 1), '') AS a,
        nullif(regexp_extract(t, '([0-9]{1,2})\s*/\s*10', 1), '') AS b,
        nullif(regexp_extract(t, '\b(10|[1-9])\b', 1), '') AS c
    FROM g
)
SELECT request_id, iteration,
    CASE WHEN grade_text IS NULL OR t = '' THEN 7
         WHEN coalesce(a, b, c) IS NULL THEN 7
         ELSE greatest(1, least(10, CAST(coalesce(a, b, c) AS INTEGER))) END::INTEGER AS score,
    CASE WHEN regexp_matches(grade_text, '(?i)FEEDBACK:') THEN trim(regexp_extract(grade_text, '(?is)FEEDBACK:(.*)', 1)) END
        AS feedback
FROM m
