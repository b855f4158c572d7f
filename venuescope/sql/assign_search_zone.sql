-- uses: stage_restaurants
-- First covering zone (lowest ordinal) per staged venue (brute force).
WITH d AS (
    SELECT v.restaurant_id, z.name, z.zone_group, z.ordinal, z.radius_m,
        2 * 6371000 * asin(sqrt(pow(sin(radians(z.latitude - v.latitude) / 2), 2)
        + cos(radians(v.latitude)) * cos(radians(z.latitude)) * pow(sin(radians(z.longitude - v.longitude) / 2), 2))) AS distance_m
    FROM stage_restaurants v CROSS JOIN search_areas z WHERE z.kind = 'zone'
), best AS (
    SELECT restaurant_id, arg_min(name, ordinal) AS zone_name, arg_min(zone_group, ordinal) AS zone_group,
        arg_min(distance_m, ordinal) AS distance_m
    FROM d WHERE distance_m <= radius_m GROUP BY restaurant_id
)
SELECT v.restaurant_id, b.zone_name, b.zone_group, b.distance_m FROM stage_restaurants v LEFT JOIN best b USING (restaurant_id)
