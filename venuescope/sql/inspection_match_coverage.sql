-- uses: stage_restaurants, unify_inspections
-- Matched-inspection coverage of open venues per city and source.
WITH s AS (
    SELECT restaurant_id, bool_or(data_source = 'BOSTON') AS b, bool_or(data_source = 'CAMBRIDGE') AS c
    FROM unify_inspections GROUP BY restaurant_id
)
SELECT v.city, count(*) AS n_venues, count(*) FILTER (WHERE s.b) AS n_matched_first_city,
    count(*) FILTER (WHERE s.c) AS n_matched_second_city, count(*) FILTER (WHERE s.b OR s.c) AS n_matched,
    count(*) FILTER (WHERE s.b OR s.c) / count(*) AS matched_share
FROM stage_restaurants v LEFT JOIN s USING (restaurant_id) WHERE NOT v.is_closed GROUP BY v.city
