-- uses: search_candidates
-- Top 20 qualifying venues per request by overall score.
SELECT request_id, rank, restaurant_id, overall_score FROM (
    SELECT request_id, restaurant_id, overall_score,
        CAST(row_number() OVER (PARTITION BY request_id ORDER BY overall_score DESC NULLS LAST, restaurant_id) AS INTEGER) AS rank
    FROM search_candidates WHERE c_ok AND l_ok AND p_ok AND a_ok AND o_ok
) WHERE rank <= 20
