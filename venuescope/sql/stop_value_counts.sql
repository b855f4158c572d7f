-- uses: stage_transit_stops
-- Top 20 municipalities by staged stops.
SELECT CAST(row_number() OVER (ORDER BY n_stops DESC, municipality ASC NULLS LAST) AS INTEGER) AS position, municipality, n_stops
FROM (SELECT municipality, count(*) AS n_stops FROM stage_transit_stops GROUP BY municipality)
ORDER BY n_stops DESC, municipality ASC NULLS LAST LIMIT 20
