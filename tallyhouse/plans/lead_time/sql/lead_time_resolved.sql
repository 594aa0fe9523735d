-- Each variant's longest proposal from its most specific source.
-- uses: lead_time_proposals
SELECT * EXCLUDE (precedence)
FROM lead_time_proposals
QUALIFY row_number() OVER (
    PARTITION BY variant_id ORDER BY precedence, new_is_min DESC, new_oos_min DESC NULLS LAST
) = 1
