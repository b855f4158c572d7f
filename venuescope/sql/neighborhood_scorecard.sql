-- uses: restaurant_scores, stage_restaurants, inspection_aggregates
-- Per neighborhood scorecard.
SELECT v.neighborhood, count(*) AS n_venues, avg(s.overall_score) AS mean_overall, avg(s.safety_score) AS mean_safety,
    count(*) FILTER (WHERE a.health_risk_level = 'HIGH_RISK') AS n_high_risk,
    count(*) FILTER (WHERE s.recommendation_tier = 'HIGHLY_RECOMMENDED') AS n_highly_recommended,
    arg_min(s.restaurant_id, (-s.overall_score, s.restaurant_id)) AS best_restaurant_id
FROM restaurant_scores s JOIN stage_restaurants v USING (restaurant_id)
LEFT JOIN inspection_aggregates a USING (restaurant_id)
GROUP BY v.neighborhood
