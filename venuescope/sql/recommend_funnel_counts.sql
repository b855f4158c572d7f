-- uses: search_candidates
-- Venues surviving each cumulative step per request.
SELECT request_id, count(*) AS n_all,
    count(*) FILTER (WHERE c_ok) AS n_cuisine,
    count(*) FILTER (WHERE c_ok AND l_ok) AS n_location,
    count(*) FILTER (WHERE c_ok AND l_ok AND p_ok) AS n_price,
    count(*) FILTER (WHERE c_ok AND l_ok AND p_ok AND a_ok) AS n_attributes,
    count(*) FILTER (WHERE c_ok AND l_ok AND p_ok AND a_ok AND o_ok) AS n_open,
    least(20, count(*) FILTER (WHERE c_ok AND l_ok AND p_ok AND a_ok AND o_ok)) AS n_final
FROM search_candidates GROUP BY request_id
