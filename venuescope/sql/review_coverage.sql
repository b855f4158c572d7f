-- uses: stage_restaurants, normalise_reviews
-- Review coverage of open venues per neighborhood.
WITH n AS (SELECT restaurant_id, count(*) AS k FROM normalise_reviews GROUP BY restaurant_id)
SELECT v.neighborhood, count(*) AS n_venues, count(n.k) AS n_reviewed, coalesce(sum(n.k), 0)::BIGINT AS n_reviews,
    count(n.k) / count(*) AS reviewed_share
FROM stage_restaurants v LEFT JOIN n USING (restaurant_id) WHERE NOT v.is_closed GROUP BY v.neighborhood
