-- uses: search_candidates, classify_requests, venue_badges, review_digest
-- The ten best venues with a safety score of 50 or more per valid request.
SELECT c.request_id,
    row_number() OVER (PARTITION BY c.request_id ORDER BY c.overall_score DESC NULLS LAST, c.restaurant_id)::INTEGER AS card_rank,
    c.restaurant_id, v.restaurant_name, c.overall_score, c.safety_score, b.price_display, b.badges, d.summary AS review_summary,
    2 * 6371000 * asin(sqrt(pow(sin(radians(c.latitude - r.user_point.latitude) / 2), 2)
        + cos(radians(r.user_point.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - r.user_point.longitude) / 2), 2)))
        / 1609.34 AS distance_miles
FROM search_candidates c
JOIN classify_requests q ON q.request_id = c.request_id AND q.verdict = 'valid'
JOIN resolve_requests r ON r.request_id = c.request_id
JOIN search_ready_venues v ON v.restaurant_id = c.restaurant_id
LEFT JOIN venue_badges b ON b.restaurant_id = c.restaurant_id
LEFT JOIN review_digest d ON d.restaurant_id = c.restaurant_id
WHERE c_ok AND l_ok AND p_ok AND a_ok AND o_ok AND c.safety_score >= 50
QUALIFY card_rank <= 10
