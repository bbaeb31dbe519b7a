-- The arrival history, with times as UTC without a zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(timestamp)) AS timestamp,
    make_timestamp(epoch_us(expectedArrival)) AS expectedArrival,
    make_timestamp(epoch_us(timeToLive)) AS timeToLive,
    make_timestamp(epoch_us(timing_source)) AS timing_source,
    make_timestamp(epoch_us(timing_insert)) AS timing_insert,
    make_timestamp(epoch_us(timing_read)) AS timing_read,
    make_timestamp(epoch_us(timing_sent)) AS timing_sent,
    make_timestamp(epoch_us(timing_received)) AS timing_received
)
FROM arrivals_native
