-- The landed files, with times as UTC without a zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(landed_at)) AS landed_at
)
FROM landed_files
