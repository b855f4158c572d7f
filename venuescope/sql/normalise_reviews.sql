-- One row per review id: the latest collection, review time parsed.
SELECT review_id, restaurant_id, restaurant_name, source, review_text, rating,
    try_strptime(review_date, '%Y-%m-%d %H:%M:%S') AS review_ts, user_name, collected_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY collected_at DESC NULLS LAST, restaurant_id NULLS FIRST, restaurant_name NULLS FIRST,
                 source NULLS FIRST, review_text NULLS FIRST, rating NULLS FIRST, review_date NULLS FIRST,
                 user_name NULLS FIRST) AS rn
    FROM reviews
) WHERE rn = 1
