-- The status snapshot, with times as UTC without a zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(created)) AS created
)
FROM line_status_native
