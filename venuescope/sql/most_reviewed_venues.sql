-- uses: normalise_reviews
-- Ten venues with the most distinct reviews.
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, restaurant_id) AS INTEGER) AS position, restaurant_id,
    restaurant_name, n_reviews
FROM (SELECT restaurant_id, min(restaurant_name) AS restaurant_name, count(*) AS n_reviews
      FROM normalise_reviews GROUP BY restaurant_id)
ORDER BY n_reviews DESC, restaurant_id LIMIT 10
