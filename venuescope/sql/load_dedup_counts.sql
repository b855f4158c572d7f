-- Per load day: rows, distinct venues, repeats, new and known venues (NULL day last).
WITH r AS (SELECT restaurant_id, CAST(loaded_at AS DATE) AS load_day FROM restaurants),
firsts AS (SELECT restaurant_id, min(load_day) AS first_day FROM r GROUP BY restaurant_id),
per_day AS (SELECT load_day, count(*) AS n_rows, count(DISTINCT restaurant_id) AS n_distinct FROM r GROUP BY load_day),
new AS (SELECT first_day, count(*) AS n_new FROM firsts GROUP BY first_day)
SELECT p.load_day, p.n_rows, p.n_distinct, p.n_rows - p.n_distinct AS n_repeated,
    coalesce(n.n_new, 0) AS n_new, p.n_distinct - coalesce(n.n_new, 0) AS n_known
FROM per_day p LEFT JOIN new n ON p.load_day IS NOT DISTINCT FROM n.first_day
