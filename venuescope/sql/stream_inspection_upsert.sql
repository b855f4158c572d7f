-- uses: stage_health_inspections
-- After the whole feed has streamed, the upserted table equals the staged table.
SELECT * FROM stage_health_inspections
