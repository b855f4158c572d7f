-- uses: stage_restaurants, assign_search_zone, normalise_reviews
-- Venues, mean rating and reviewed share per zone.
WITH v AS (
    SELECT s.restaurant_id, s.rating, a.zone_name,
        s.restaurant_id IN (SELECT restaurant_id FROM normalise_reviews) AS reviewed
    FROM stage_restaurants s JOIN assign_search_zone a USING (restaurant_id)
    WHERE NOT s.is_closed AND a.zone_name IS NOT NULL
), z AS (SELECT DISTINCT name AS zone_name FROM search_areas WHERE kind = 'zone'),
agg AS (
    SELECT zone_name, count(*) AS n, avg(rating) FILTER (WHERE rating > 0) AS mean_rating,
        count(*) FILTER (WHERE reviewed) AS n_reviewed
    FROM v GROUP BY zone_name
)
SELECT z.zone_name, coalesce(agg.n, 0) AS n_venues, agg.mean_rating, coalesce(agg.n_reviewed, 0) AS n_reviewed,
    CASE WHEN coalesce(agg.n, 0) > 0 THEN agg.n_reviewed / agg.n END AS reviewed_share
FROM z LEFT JOIN agg USING (zone_name)
