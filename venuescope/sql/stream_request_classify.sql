-- uses: classify_requests
-- After the whole feed has streamed, one verdict per request.
SELECT * FROM classify_requests
