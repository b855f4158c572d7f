-- First sighting per business id over usable pages (HTTP 200, body a JSON object).
WITH pages AS (
    SELECT page_id, zone_name, fetched_at, body FROM search_pages
    WHERE http_status = 200 AND coalesce(json_valid(body), false)
), obj AS (
    SELECT page_id, zone_name, fetched_at, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body FROM pages
), biz AS (
    SELECT page_id, zone_name, fetched_at,
        json_transform(json_extract(body, '$.businesses'),
            '[{"id":"VARCHAR","name":"VARCHAR","is_closed":"BOOLEAN","url":"VARCHAR","review_count":"INTEGER",
               "categories":[{"alias":"VARCHAR","title":"VARCHAR"}],"rating":"DOUBLE",
               "coordinates":{"latitude":"DOUBLE","longitude":"DOUBLE"},"price":"VARCHAR",
               "location":{"address1":"VARCHAR","city":"VARCHAR","zip_code":"VARCHAR","state":"VARCHAR"},
               "phone":"VARCHAR"}]') AS bs
    FROM obj WHERE body IS NOT NULL
), s AS (
    SELECT page_id, zone_name, fetched_at, pos, bs[pos] AS b
    FROM biz, LATERAL (SELECT unnest(generate_series(1, len(bs))) AS pos)
), f AS (
    SELECT *, row_number() OVER (PARTITION BY b.id ORDER BY fetched_at NULLS LAST, page_id NULLS LAST, pos) AS rn
    FROM s WHERE b.id IS NOT NULL
)
SELECT b.id AS restaurant_id, b.name AS name, b.location.address1 AS address,
    coalesce(b.location.city, 'Boston') AS city, coalesce(b.location.state, 'MA') AS state,
    b.location.zip_code AS zip_code, b.coordinates.latitude AS latitude, b.coordinates.longitude AS longitude,
    CASE WHEN len(coalesce(b.categories, [])) > 0 THEN b.categories[1].title ELSE 'Other' END AS primary_cuisine,
    array_to_string(list_transform(coalesce(b.categories, []), lambda c: coalesce(c.alias, '')), '|') AS category_aliases,
    array_to_string(list_transform(coalesce(b.categories, []), lambda c: coalesce(c.title, '')), '|') AS category_titles,
    b.rating AS rating, b.review_count AS review_count, coalesce(b.price, '') AS price_tier, b.is_closed AS is_closed,
    b.phone AS phone, b.url AS url, zone_name AS neighborhood
FROM f WHERE rn = 1
