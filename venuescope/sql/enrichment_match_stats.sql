-- uses: place_details_loaded
-- Match statistics of the loaded place details.
SELECT count(*) AS n_total,
    count(*) FILTER (WHERE match_status = 'found') AS n_found,
    count(*) FILTER (WHERE match_status = 'not_found') AS n_not_found,
    count(*) FILTER (WHERE match_status = 'error') AS n_error,
    count(*) FILTER (WHERE match_status IS NULL OR match_status NOT IN ('found', 'not_found', 'error')) AS n_other,
    CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE match_status = 'found') / count(*) END AS success_pct
FROM place_details_loaded
