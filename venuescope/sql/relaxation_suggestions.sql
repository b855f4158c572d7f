-- uses: search_candidates, classify_requests
-- For valid requests without a venue: venues that meet all conditions but one.
WITH failed AS (
    SELECT request_id FROM search_candidates JOIN classify_requests USING (request_id)
    WHERE verdict = 'valid'
    GROUP BY request_id HAVING NOT bool_or(c_ok AND l_ok AND p_ok AND a_ok AND o_ok)
),
asked AS (
    SELECT *,
        list_has_any(dietary, ['vegetarian', 'vegan']) OR list_has_any(meal_time, ['breakfast', 'lunch', 'dinner'])
        OR list_has_any(accessibility, ['wheelchair', 'group', 'groups', 'children', 'kids', 'family'])
        OR list_has_any(service_type, ['outdoor', 'takeout', 'delivery', 'reservations', 'reservable'])
        OR list_has_any(special_needs, ['coffee_shop', 'cafe', 'pet_friendly', 'dogs', 'live_music']) AS has_flags
    FROM resolve_requests JOIN failed USING (request_id)
),
counts AS (
    SELECT request_id,
        count(*) FILTER (WHERE l_ok AND p_ok AND a_ok AND o_ok) AS without_cuisine,
        count(*) FILTER (WHERE c_ok AND l_ok AND p_ok AND o_ok) AS without_attributes,
        count(*) FILTER (WHERE c_ok AND p_ok AND a_ok AND o_ok) AS without_location,
        count(*) FILTER (WHERE c_ok AND l_ok AND a_ok AND o_ok) AS without_price,
        count(*) FILTER (WHERE c_ok AND l_ok AND p_ok AND a_ok) AS without_open_now
    FROM search_candidates JOIN failed USING (request_id) GROUP BY request_id
),
suggestions AS (
    SELECT request_id, 1 AS turn, 'cuisine' AS condition, without_cuisine AS n_venues FROM asked JOIN counts USING (request_id) WHERE cuisine IS NOT NULL
    UNION ALL SELECT request_id, 2, 'attributes', without_attributes FROM asked JOIN counts USING (request_id) WHERE has_flags
    UNION ALL SELECT request_id, 3, 'location', without_location FROM asked JOIN counts USING (request_id) WHERE location_mode IN ('include_strict', 'exclude')
    UNION ALL SELECT request_id, 4, 'price', without_price FROM asked JOIN counts USING (request_id) WHERE effective_price_level IS NOT NULL
    UNION ALL SELECT request_id, 5, 'open_now', without_open_now FROM asked JOIN counts USING (request_id) WHERE open_now
)
SELECT request_id, condition, n_venues,
    row_number() OVER (PARTITION BY request_id ORDER BY n_venues DESC, turn)::INTEGER AS suggestion_rank
FROM suggestions
