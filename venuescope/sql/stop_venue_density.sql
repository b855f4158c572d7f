-- uses: stage_transit_stops, stage_restaurants
-- Open venues within 500 m and 1500 m of every staged stop row (brute force).
WITH s AS (SELECT *, row_number() OVER () AS rid FROM stage_transit_stops),
v AS (SELECT latitude, longitude FROM stage_restaurants WHERE NOT is_closed),
d AS (
    SELECT s.rid, round(6371000 * acos(least(1.0,
        cos(radians(s.latitude)) * cos(radians(v.latitude)) * cos(radians(v.longitude) - radians(s.longitude))
        + sin(radians(s.latitude)) * sin(radians(v.latitude)))), 2) AS m
    FROM s CROSS JOIN v
)
SELECT s.stop_id, s.stop_name,
    (SELECT count(*) FROM d WHERE d.rid = s.rid AND d.m <= 500) AS n_venues_500,
    (SELECT count(*) FROM d WHERE d.rid = s.rid AND d.m <= 1500) AS n_venues_1500
FROM s
