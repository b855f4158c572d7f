-- uses: normalise_reviews
-- After the whole feed has streamed, the keyed review table equals the normalised reviews.
SELECT review_id, restaurant_id, source, review_text, rating, review_ts, collected_at FROM normalise_reviews
