-- The distinct proposals of all sources.
-- uses: lead_time_proposals
SELECT DISTINCT variant_id, new_is_min, new_oos_min FROM lead_time_proposals
