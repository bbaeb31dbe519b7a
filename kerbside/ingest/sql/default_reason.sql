-- Statuses with the default for a missing reason.
-- uses: explode_statuses
SELECT * REPLACE (coalesce(reason, 'No disruptions') AS reason) FROM explode_statuses
