-- Cuisine keyword after whole-word typo fixes.
WITH t AS (
    SELECT request_id,
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(query_text, '')),
            '\bmeican\b', 'mexican', 'g'), '\bmexian\b', 'mexican', 'g'), '\bitailan\b', 'italian', 'g'),
            '\bitallian\b', 'italian', 'g'), '\bchinease\b', 'chinese', 'g'), '\bchineese\b', 'chinese', 'g'),
            '\bthia\b', 'thai', 'g'), '\bjapenese\b', 'japanese', 'g'), '\bjapanes\b', 'japanese', 'g'),
            '\bkoren\b', 'korean', 'g'), '\bvietnames\b', 'vietnamese', 'g') AS corrected_text
    FROM search_requests
)
SELECT request_id, corrected_text,
    CASE WHEN contains(corrected_text, 'mexican') THEN 'Mexican' WHEN contains(corrected_text, 'italian') THEN 'Italian'
         WHEN contains(corrected_text, 'chinese') THEN 'Chinese' WHEN contains(corrected_text, 'indian') THEN 'Indian'
         WHEN contains(corrected_text, 'thai') THEN 'Thai' WHEN contains(corrected_text, 'japanese') THEN 'Japanese'
         WHEN contains(corrected_text, 'korean') THEN 'Korean' WHEN contains(corrected_text, 'vietnamese') THEN 'Vietnamese'
         WHEN contains(corrected_text, 'pizza') THEN 'Pizza' END AS cuisine
FROM t
