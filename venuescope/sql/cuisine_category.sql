-- uses: stage_restaurants
-- Cuisine category by ordered keyword rules.
SELECT restaurant_id, primary_cuisine,
    CASE WHEN contains(lower(primary_cuisine), 'italian') THEN 'Italian'
         WHEN contains(lower(primary_cuisine), 'chinese') THEN 'Chinese'
         WHEN contains(lower(primary_cuisine), 'mexican') THEN 'Mexican'
         WHEN contains(lower(primary_cuisine), 'japanese') OR contains(lower(primary_cuisine), 'sushi') THEN 'Japanese'
         WHEN contains(lower(primary_cuisine), 'thai') THEN 'Thai'
         WHEN contains(lower(primary_cuisine), 'indian') THEN 'Indian'
         WHEN contains(lower(primary_cuisine), 'american') OR contains(lower(primary_cuisine), 'burger') THEN 'American'
         WHEN contains(lower(primary_cuisine), 'pizza') THEN 'Pizza'
         WHEN contains(lower(primary_cuisine), 'vietnamese') OR contains(lower(primary_cuisine), 'pho') THEN 'Vietnamese'
         WHEN contains(lower(primary_cuisine), 'korean') THEN 'Korean'
         WHEN contains(lower(primary_cuisine), 'mediterranean') OR contains(lower(primary_cuisine), 'greek') THEN 'Mediterranean'
         ELSE 'Other' END AS cuisine_category
FROM stage_restaurants
