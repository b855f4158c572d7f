-- Structured request from the analyst output text (fenced or bare JSON).
WITH b AS (SELECT request_id, trim(analyst_output) AS t FROM search_requests),
body AS (
    SELECT request_id, trim(CASE WHEN contains(t, '```json') THEN split_part(substr(t, strpos(t, '```json') + 7), '```', 1)
                                 WHEN contains(t, '```') THEN split_part(substr(t, strpos(t, '```') + 3), '```', 1)
                                 ELSE t END) AS body
    FROM b
), v AS (
    SELECT request_id, body, coalesce(body <> '' AND json_valid(body), false) AS valid FROM body
), p AS (
    SELECT request_id, CASE WHEN ok THEN body END AS body, ok
    FROM (SELECT request_id, body, valid AND json_type(CASE WHEN valid THEN body END) = 'OBJECT' AS ok FROM v)
)
SELECT request_id, ok AS parsed_ok,
    CASE WHEN ok THEN json_extract_string(body, '$.cuisine') END AS cuisine,
    {'name': CASE WHEN ok THEN json_extract_string(body, '$.location.name') END,
     'mode': coalesce(CASE WHEN ok THEN json_extract_string(body, '$.location.mode') END, 'none'),
     'radius_miles': CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.location.radius_miles') AS DOUBLE) END}
        AS location,
    {'max_price_level': CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.budget.max_price_level') AS INTEGER) END,
     'max_dollars': CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.budget.max_dollars') AS INTEGER) END} AS budget,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.open_now') AS BOOLEAN) END AS open_now,
    {'dietary': coalesce(CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.filters.dietary') AS VARCHAR[]) END, []::VARCHAR[]),
     'meal_time': coalesce(CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.filters.meal_time') AS VARCHAR[]) END, []::VARCHAR[]),
     'accessibility': coalesce(CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.filters.accessibility') AS VARCHAR[]) END, []::VARCHAR[]),
     'service_type': coalesce(CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.filters.service_type') AS VARCHAR[]) END, []::VARCHAR[]),
     'special_needs': coalesce(CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.filters.special_needs') AS VARCHAR[]) END, []::VARCHAR[])}
        AS filters
FROM p
