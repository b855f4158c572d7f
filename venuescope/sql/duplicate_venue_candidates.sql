-- uses: stage_restaurants
-- Venue pairs within 50 m with strongly similar names (brute force).
WITH p AS (
    SELECT a.restaurant_id AS restaurant_id_a, b.restaurant_id AS restaurant_id_b,
        a.restaurant_name AS na, b.restaurant_name AS nb,
        round(6371000 * acos(least(1.0,
            cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(b.longitude) - radians(a.longitude))
            + sin(radians(a.latitude)) * sin(radians(b.latitude)))), 2) AS distance_m
    FROM stage_restaurants a JOIN stage_restaurants b ON a.restaurant_id < b.restaurant_id
), s AS (
    SELECT *, CASE WHEN na = nb THEN 100 WHEN contains(na, nb) OR contains(nb, na) THEN 90
                   WHEN levenshtein(na, nb) <= 3 THEN 80 END AS name_similarity
    FROM p WHERE distance_m <= 50
)
SELECT restaurant_id_a, restaurant_id_b, distance_m, name_similarity::INTEGER AS name_similarity
FROM s WHERE name_similarity IS NOT NULL
