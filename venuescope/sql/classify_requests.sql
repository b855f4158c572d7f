-- Request text gate.
WITH q AS (SELECT request_id, lower(coalesce(query_text, '')) AS q FROM search_requests),
f AS (
    SELECT request_id, q, ' ' || q || ' ' AS pq,
        contains(q, 'restaurant') OR contains(q, 'food') OR contains(q, 'cuisine') OR contains(q, 'place')
            OR contains(q, 'spot') AS food_ctx
    FROM q
)
SELECT request_id,
    CASE WHEN length(trim(q)) < 2 THEN 'too_short'
         WHEN length(q) > 500 THEN 'too_long'
         WHEN list_bool_or(list_transform(['alaska', 'seattle', 'portland oregon', 'new york city', 'new york', 'nyc',
                 'chicago', 'los angeles', 'san francisco', 'miami', 'texas', 'california', 'florida', 'washington state',
                 'canada', 'austin', 'denver'], lambda p: contains(pq, ' ' || p || ' ')))
           OR (NOT food_ctx AND list_bool_or(list_transform(['cambodia', 'thailand', 'vietnam', 'china', 'japan', 'korea',
                 'france', 'italy', 'spain', 'mexico'], lambda p: contains(pq, ' ' || p || ' ')))) THEN 'out_of_area'
         WHEN NOT list_bool_or(list_transform(['food', 'restaurant', 'eat', 'dining', 'dinner', 'lunch', 'breakfast',
                 'cuisine', 'mexican', 'italian', 'chinese', 'thai', 'indian', 'pizza', 'burger', 'sushi', 'cafe', 'coffee',
                 'vegan', 'vegetarian', 'place', 'spot', 'friendly', 'caffe', 'cofee', 'cofe', 'foosd', 'fo0d', 'fod',
                 'resturant', 'restarant', 'eating', 'meican', 'near', 'in', 'at', 'around'], lambda k: contains(q, k)))
           THEN 'no_keywords'
         ELSE 'valid' END AS verdict
FROM f
