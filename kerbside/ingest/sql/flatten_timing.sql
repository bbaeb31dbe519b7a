-- The nested times of each prediction as columns.
-- uses: conform_columns
SELECT response_id, pos, id, COLUMNS('^timing_') FROM conform_columns
