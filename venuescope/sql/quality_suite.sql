-- uses: stage_restaurants, stage_health_inspections, restaurant_scores, recommendations_fact
-- Failing-row counts of the declared checks.
WITH dup AS (
    SELECT 'raw_restaurant_id_unique' AS check_name, coalesce(sum(n), 0) AS n_failed FROM
        (SELECT count(*) AS n FROM restaurants WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id HAVING count(*) > 1)
    UNION ALL SELECT 'raw_stop_id_unique', coalesce(sum(n), 0) FROM
        (SELECT count(*) AS n FROM transit_stops WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) > 1)
    UNION ALL SELECT 'raw_route_id_unique', coalesce(sum(n), 0) FROM
        (SELECT count(*) AS n FROM transit_routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_restaurant_id_unique', coalesce(sum(n), 0) FROM
        (SELECT count(*) AS n FROM stage_restaurants GROUP BY restaurant_id HAVING count(*) > 1)
    UNION ALL SELECT 'stg_inspection_id_unique', coalesce(sum(n), 0) FROM
        (SELECT count(*) AS n FROM stage_health_inspections GROUP BY inspection_id HAVING count(*) > 1)
    UNION ALL SELECT 'fact_key_unique', coalesce(sum(n), 0) FROM
        (SELECT count(*) AS n FROM recommendations_fact GROUP BY restaurant_id, recommendation_date HAVING count(*) > 1)
), rowwise AS (
    SELECT 'raw_restaurant_id_not_null', count(*) FILTER (WHERE restaurant_id IS NULL) FROM restaurants
    UNION ALL SELECT 'raw_name_not_null', count(*) FILTER (WHERE name IS NULL) FROM restaurants
    UNION ALL SELECT 'raw_latitude_not_null', count(*) FILTER (WHERE latitude IS NULL) FROM restaurants
    UNION ALL SELECT 'raw_longitude_not_null', count(*) FILTER (WHERE longitude IS NULL) FROM restaurants
    UNION ALL SELECT 'raw_case_number_not_null', count(*) FILTER (WHERE case_number IS NULL) FROM sanitary_cases
    UNION ALL SELECT 'raw_establishment_name_not_null', count(*) FILTER (WHERE establishment_name IS NULL) FROM sanitary_cases
    UNION ALL SELECT 'stg_rating_range', count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) FROM stage_restaurants
    UNION ALL SELECT 'stg_coordinates_box', count(*) FILTER (WHERE NOT latitude BETWEEN 42.2 AND 42.5
                                                             OR NOT longitude BETWEEN -71.2 AND -70.9) FROM stage_restaurants
    UNION ALL SELECT 'scores_tier_values', count(*) FILTER (WHERE recommendation_tier IS NULL OR recommendation_tier NOT IN
        ('HIGHLY_RECOMMENDED', 'RECOMMENDED', 'AVERAGE', 'BELOW_AVERAGE')) FROM restaurant_scores
    UNION ALL SELECT 'scores_overall_range', count(*) FILTER (WHERE overall_score NOT BETWEEN 0 AND 100) FROM restaurant_scores
)
SELECT check_name, CAST(n_failed AS BIGINT) AS n_failed, CASE WHEN n_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT * FROM dup UNION ALL SELECT * FROM rowwise)
