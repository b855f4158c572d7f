-- uses: stage_transit_stops
-- Three nearest staged stops per request with a user point (brute force).
SELECT request_id, stop_rank, stop_id, stop_name, distance_m, CAST(floor(distance_m / 80) AS INTEGER) AS walk_minutes FROM (
    SELECT r.request_id, s.stop_id, s.stop_name, d.distance_m,
        CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY d.distance_m, s.stop_id, s.stop_name) AS INTEGER) AS stop_rank
    FROM search_requests r CROSS JOIN stage_transit_stops s,
    LATERAL (SELECT 2 * 6371000 * asin(sqrt(pow(sin(radians(s.latitude - r.user_latitude) / 2), 2)
        + cos(radians(r.user_latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - r.user_longitude) / 2), 2)))
        AS distance_m) d
    WHERE r.user_latitude IS NOT NULL AND r.user_longitude IS NOT NULL
) WHERE stop_rank <= 3
