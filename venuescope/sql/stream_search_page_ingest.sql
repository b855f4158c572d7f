-- uses: ingest_search_pages
-- After the pages have streamed in fetch order, each business id appended once.
SELECT restaurant_id, name, latitude, longitude, primary_cuisine, price_tier, neighborhood FROM ingest_search_pages
