-- uses: stage_transit_routes
-- Routes per type description and mode.
SELECT route_type_description, transit_mode, count(*) AS n_routes FROM stage_transit_routes GROUP BY ALL
