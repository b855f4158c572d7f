-- uses: search_ready_venues
-- Feature badges and price display per search-ready venue.
SELECT restaurant_id,
    list_filter([CASE WHEN serves_vegetarian THEN 'Vegetarian' END, CASE WHEN is_wheelchair_accessible THEN 'Accessible' END,
                 CASE WHEN good_for_groups THEN 'Groups' END, CASE WHEN allows_dogs THEN 'Pet-friendly' END,
                 CASE WHEN outdoor_seating THEN 'Outdoor' END], lambda x: x IS NOT NULL) AS badges,
    repeat('$', coalesce(price_level, 0)) AS price_display
FROM search_ready_venues
