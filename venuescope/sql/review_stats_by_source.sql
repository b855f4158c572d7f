-- uses: normalise_reviews
-- Review volume and mean rating per source.
SELECT source, count(*) AS n_reviews, count(DISTINCT restaurant_id) AS n_venues,
    count(*) / count(DISTINCT restaurant_id) AS reviews_per_venue,
    avg(rating) FILTER (WHERE rating > 0) AS mean_rating,
    count(*) FILTER (WHERE rating = 0) AS n_unrated
FROM normalise_reviews GROUP BY source
