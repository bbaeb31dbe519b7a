-- The captured responses, with times as UTC without a zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(fetched_at)) AS fetched_at
)
FROM feed_responses
