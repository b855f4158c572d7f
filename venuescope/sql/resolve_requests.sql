-- uses: parse_request_json
-- Parsed request combined with UI choices.
SELECT p.request_id, p.cuisine,
    coalesce(r.search_area, p.location.name) AS location_name,
    coalesce(p.location.mode, 'none') AS location_mode,
    coalesce(p.location.radius_miles, 1.5) AS radius_miles,
    coalesce(r.ui_price_level, p.budget.max_price_level)::INTEGER AS effective_price_level,
    p.open_now,
    list_filter(list_transform(p.filters.dietary, lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> '') AS dietary,
    list_filter(list_transform(p.filters.meal_time, lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> '') AS meal_time,
    list_filter(list_transform(p.filters.accessibility, lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> '') AS accessibility,
    list_filter(list_transform(p.filters.service_type, lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> '') AS service_type,
    list_filter(list_transform(p.filters.special_needs, lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> '') AS special_needs,
    CASE WHEN r.user_latitude IS NOT NULL AND r.user_longitude IS NOT NULL
         THEN {'latitude': r.user_latitude, 'longitude': r.user_longitude} END AS user_point
FROM parse_request_json p JOIN search_requests r USING (request_id)
