-- uses: attribute_recommend, resolve_requests, nearest_stops_to_users, transit_access
-- Trip estimate from the user's nearest stop to each top-five venue's nearest stop.
WITH p AS (
    SELECT a.request_id, a.restaurant_id FROM attribute_recommend a JOIN resolve_requests r USING (request_id)
    WHERE a.rank <= 5 AND r.user_point IS NOT NULL
), j AS (
    SELECT p.request_id, p.restaurant_id, o.stop_name AS origin_stop, o.distance_m AS om,
        d.stop_name AS destination_stop, d.walking_time_minutes AS dw
    FROM p JOIN nearest_stops_to_users o ON o.request_id = p.request_id AND o.stop_rank = 1
    JOIN transit_access d ON d.restaurant_id = p.restaurant_id AND d.proximity_rank = 1
), k AS (
    SELECT *, lower(origin_stop) || chr(1) || lower(destination_stop) AS names FROM j
)
SELECT request_id, restaurant_id, origin_stop, destination_stop,
    CAST(floor(om / 80) AS INTEGER) AS origin_walk_min, CAST(floor(dw) AS INTEGER) AS dest_walk_min,
    CASE WHEN list_bool_or(list_transform(['harvard', 'central', 'kendall', 'park street', 'downtown', 'south station',
                  'broadway', 'andrew', 'jfk'], lambda w: contains(names, w))) THEN 'Red Line'
         WHEN list_bool_or(list_transform(['oak grove', 'sullivan', 'community', 'north station', 'haymarket', 'state',
                  'chinatown', 'tufts', 'back bay', 'massachusetts', 'ruggles', 'roxbury', 'jackson', 'stony brook',
                  'green street', 'forest hills'], lambda w: contains(names, w))) THEN 'Orange Line'
         WHEN list_bool_or(list_transform(['government', 'boylston', 'arlington', 'copley', 'hynes', 'kenmore', 'fenway'],
                  lambda w: contains(names, w))) THEN 'Green Line'
         WHEN list_bool_or(list_transform(['wonderland', 'revere', 'beachmont', 'suffolk', 'orient', 'wood island',
                  'airport', 'maverick', 'aquarium'], lambda w: contains(names, w))) THEN 'Blue Line'
         ELSE 'MBTA' END AS line,
    CAST(floor(om / 80) + 10 + floor(dw) AS INTEGER) AS total_min
FROM k
