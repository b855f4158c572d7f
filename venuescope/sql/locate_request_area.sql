-- uses: resolve_requests
-- Gazetteer lookup: lowest-ordinal area whose name occurs in the location name.
WITH hits AS (
    SELECT r.request_id, arg_min(a.area_id, a.ordinal) AS area_id, arg_min(a.name, a.ordinal) AS area_name,
           arg_min(a.latitude, a.ordinal) AS lat, arg_min(a.longitude, a.ordinal) AS lng
    FROM resolve_requests r JOIN search_areas a ON contains(lower(r.location_name), lower(a.name)) AND a.name <> ''
    GROUP BY r.request_id
)
SELECT r.request_id, h.area_id, h.area_name, coalesce(h.lat, 42.3601) AS latitude, coalesce(h.lng, -71.0589) AS longitude,
    h.request_id IS NOT NULL AS matched
FROM resolve_requests r LEFT JOIN hits h USING (request_id)
