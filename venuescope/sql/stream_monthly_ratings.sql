-- Reviews collected within 45 days, counted once, per venue and month.
WITH timed AS (
    SELECT *, try_strptime(review_date, '%Y-%m-%d %H:%M:%S') AS review_ts FROM reviews
),
counted AS (
    SELECT * FROM timed WHERE collected_at <= review_ts + INTERVAL 45 DAY
    QUALIFY row_number() OVER (PARTITION BY review_id, review_ts ORDER BY collected_at, rating, restaurant_id) = 1
)
SELECT restaurant_id, date_trunc('month', review_ts)::DATE AS month_start, count(*) AS n_reviews,
    avg(rating) FILTER (rating > 0) AS mean_rating
FROM counted GROUP BY 1, 2
