-- uses: restaurant_scores, stage_restaurants
-- Top three venues per (neighborhood, primary cuisine).
SELECT neighborhood, primary_cuisine, position, restaurant_id, overall_score FROM (
    SELECT v.neighborhood, v.primary_cuisine, s.restaurant_id, s.overall_score,
        CAST(row_number() OVER (PARTITION BY v.neighborhood, v.primary_cuisine
                                ORDER BY s.overall_score DESC NULLS LAST, s.restaurant_id) AS INTEGER) AS position
    FROM restaurant_scores s JOIN stage_restaurants v USING (restaurant_id)
) WHERE position <= 3
