-- uses: transit_trip_estimate, distance_sort_from_user, transit_access
-- Directions text, distance and drive estimate per trip.
SELECT t.request_id, t.restaurant_id, d.distance_miles,
    CAST(floor(d.distance_miles * 20) AS INTEGER) AS drive_min, t.total_min,
    'Walk to ' || t.origin_stop || ' (~' || CAST(t.origin_walk_min AS VARCHAR) || ' min). '
    || 'Take ' || t.line || '. '
    || 'Walk from ' || t.destination_stop || ' (~' || CAST(t.dest_walk_min AS VARCHAR) || ' min). '
    || 'Total transit time: ~' || CAST(t.total_min AS VARCHAR) || ' minutes. '
    || 'Accessibility: ' || coalesce(a.accessibility_category, 'Unknown') || '.' AS directions
FROM transit_trip_estimate t
LEFT JOIN distance_sort_from_user d ON d.request_id = t.request_id AND d.restaurant_id = t.restaurant_id
LEFT JOIN transit_access a ON a.restaurant_id = t.restaurant_id AND a.proximity_rank = 1
