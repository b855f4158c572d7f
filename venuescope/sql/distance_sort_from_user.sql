-- uses: attribute_recommend, resolve_requests, stage_restaurants
-- Recommended venues re-ordered by distance from the user's point.
WITH d AS (
    SELECT a.request_id, a.rank, a.restaurant_id,
        2 * 6371000 * asin(sqrt(pow(sin(radians(s.latitude - r.user_point.latitude) / 2), 2)
        + cos(radians(r.user_point.latitude)) * cos(radians(s.latitude))
          * pow(sin(radians(s.longitude - r.user_point.longitude) / 2), 2))) AS distance_m
    FROM attribute_recommend a JOIN resolve_requests r USING (request_id) JOIN stage_restaurants s USING (restaurant_id)
    WHERE r.user_point IS NOT NULL
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance_m NULLS LAST, rank) AS INTEGER)
        AS distance_rank,
    restaurant_id, distance_m, distance_m / 1609.34 AS distance_miles
FROM d
