-- uses: resolve_requests, search_ready_venues, stage_restaurants
-- Every (request, venue) pair with each condition of the attribute search evaluated (brute force).
SELECT r.request_id, v.restaurant_id, v.overall_score, s.rating, s.latitude, s.longitude, v.price_level, v.safety_score,
    (r.cuisine IS NULL OR lower(r.cuisine) = lower(v.primary_cuisine)) AS c_ok,
    CASE r.location_mode
        WHEN 'include_strict' THEN coalesce(lower(v.city) = lower(r.location_name)
                                            OR starts_with(lower(v.neighborhood), lower(r.location_name)), false)
        WHEN 'exclude' THEN NOT coalesce(lower(v.city) = lower(r.location_name)
                                         OR starts_with(lower(v.neighborhood), lower(r.location_name)), false)
        ELSE true END AS l_ok,
    (r.effective_price_level IS NULL OR v.price_level <= r.effective_price_level OR v.price_level = 0) AS p_ok,
    ((NOT list_contains(r.dietary, 'vegetarian') OR coalesce(v.serves_vegetarian, false))
     AND (NOT list_contains(r.dietary, 'vegan') OR coalesce(v.serves_vegetarian, false))
     AND (NOT list_contains(r.meal_time, 'breakfast') OR coalesce(v.serves_breakfast, false))
     AND (NOT list_contains(r.meal_time, 'lunch') OR coalesce(v.serves_lunch, false))
     AND (NOT list_contains(r.meal_time, 'dinner') OR coalesce(v.serves_dinner, false))
     AND (NOT list_contains(r.accessibility, 'wheelchair') OR coalesce(v.is_wheelchair_accessible, false))
     AND (NOT (list_contains(r.accessibility, 'group') OR list_contains(r.accessibility, 'groups')) OR coalesce(v.good_for_groups, false))
     AND (NOT (list_contains(r.accessibility, 'children') OR list_contains(r.accessibility, 'kids')
               OR list_contains(r.accessibility, 'family')) OR coalesce(v.good_for_children, false))
     AND (NOT list_contains(r.service_type, 'outdoor') OR coalesce(v.outdoor_seating, false))
     AND (NOT list_contains(r.service_type, 'takeout') OR coalesce(v.takeout, false))
     AND (NOT list_contains(r.service_type, 'delivery') OR coalesce(v.delivery, false))
     AND (NOT (list_contains(r.service_type, 'reservations') OR list_contains(r.service_type, 'reservable')) OR coalesce(v.reservable, false))
     AND (NOT (list_contains(r.special_needs, 'coffee_shop') OR list_contains(r.special_needs, 'cafe')) OR coalesce(v.serves_coffee, false))
     AND (NOT (list_contains(r.special_needs, 'pet_friendly') OR list_contains(r.special_needs, 'dogs')) OR coalesce(v.allows_dogs, false))
     AND (NOT list_contains(r.special_needs, 'live_music') OR coalesce(v.live_music, false))) AS a_ok,
    (NOT coalesce(r.open_now, false) OR coalesce(v.open_now, false)) AS o_ok
FROM resolve_requests r CROSS JOIN search_ready_venues v JOIN stage_restaurants s USING (restaurant_id)
