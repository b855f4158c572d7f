-- Current raw snapshot per venue after the whole feed has streamed.
SELECT restaurant_id, name, city, zip_code, latitude, longitude, rating, is_closed, loaded_at, updated_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY restaurant_id
        ORDER BY loaded_at DESC NULLS FIRST, updated_at DESC NULLS FIRST, name NULLS FIRST, phone NULLS FIRST,
                 url NULLS FIRST, address NULLS FIRST, address2 NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                 zip_code NULLS FIRST, neighborhood NULLS FIRST, full_address NULLS FIRST, latitude NULLS FIRST,
                 longitude NULLS FIRST, primary_cuisine NULLS FIRST, category_aliases NULLS FIRST,
                 category_titles NULLS FIRST, rating NULLS FIRST, review_count NULLS FIRST, price_tier NULLS FIRST,
                 is_closed NULLS FIRST, api_key_used NULLS FIRST, search_location NULLS FIRST) AS rn
    FROM restaurants
) WHERE rn = 1
