-- Final target of the incremental snapshot load: per venue, the earliest day's earliest row.
SELECT restaurant_id, name, address, city, zip_code, latitude, longitude, rating, review_count, price_tier, is_closed,
    loaded_at, updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY restaurant_id
        ORDER BY CAST(loaded_at AS DATE) NULLS LAST, loaded_at NULLS LAST, updated_at NULLS LAST, name NULLS FIRST,
                 address NULLS FIRST, city NULLS FIRST, zip_code NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                 rating NULLS FIRST, review_count NULLS FIRST, price_tier NULLS FIRST, is_closed NULLS FIRST) AS rn
    FROM restaurants
) WHERE rn = 1
