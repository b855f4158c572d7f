-- One row per unbroken run of a venue's snapshots with equal tracked values.
WITH cleaned AS (
    SELECT restaurant_id, loaded_at, updated_at,
        regexp_replace(upper(trim(name)), '\s+', ' ', 'g') AS restaurant_name,
        coalesce(primary_cuisine, split_part(category_aliases, '|', 1), 'UNKNOWN') AS primary_cuisine,
        (CASE price_tier WHEN '$' THEN 1 WHEN '$$' THEN 2 WHEN '$$$' THEN 3 WHEN '$$$$' THEN 4 ELSE 0 END)::INTEGER AS price_level,
        coalesce(rating, 0.0) AS rating,
        coalesce(is_closed, false) AS is_closed
    FROM restaurants
    WHERE loaded_at IS NOT NULL
),
snapshots AS (
    SELECT *, row(restaurant_name, primary_cuisine, price_level, rating, is_closed) AS tracked
    FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id, loaded_at
        ORDER BY updated_at DESC NULLS FIRST, restaurant_name NULLS FIRST, primary_cuisine, price_level, rating, is_closed) = 1
),
opening AS (
    SELECT * FROM snapshots
    WINDOW in_time AS (PARTITION BY restaurant_id ORDER BY loaded_at)
    QUALIFY row_number() OVER in_time = 1 OR tracked IS DISTINCT FROM lag(tracked) OVER in_time
)
SELECT restaurant_id, loaded_at AS valid_from,
    lead(loaded_at) OVER in_time AS valid_to,
    lead(loaded_at) OVER in_time IS NULL AS is_current,
    restaurant_name, primary_cuisine, price_level, rating, is_closed
FROM opening
WINDOW in_time AS (PARTITION BY restaurant_id ORDER BY loaded_at)
