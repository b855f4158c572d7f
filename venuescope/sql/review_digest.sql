-- uses: normalise_reviews, stage_restaurants
-- Digest of the five latest substantial reviews per open venue.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY review_ts DESC NULLS LAST, review_id) AS rk
    FROM normalise_reviews WHERE review_text IS NOT NULL AND length(review_text) > 10
), agg AS (
    SELECT restaurant_id, count(*) AS n, avg(rating) AS m,
        string_agg('Rating ' || printf('%.1f', rating) || '/5: ' || review_text, chr(10) || chr(10) ORDER BY rk) AS d
    FROM r WHERE rk <= 5 GROUP BY restaurant_id
)
SELECT v.restaurant_id, coalesce(agg.n, 0)::INTEGER AS n_reviews, agg.m AS mean_rating, agg.d AS digest,
    CASE WHEN agg.n > 0 THEN 'Based on ' || agg.n || ' reviews with average rating of '
                             || printf('%.1f', round(agg.m, 1)) || '/5'
         ELSE 'No reviews available yet' END AS summary
FROM stage_restaurants v LEFT JOIN agg USING (restaurant_id) WHERE NOT v.is_closed
