-- The newest message of each prediction, unless it is a withdrawal.
-- uses: good_arrivals
SELECT id AS prediction_id, lineId AS line_id, vehicleId AS vehicle_id, naptanId AS naptan_id,
       timestamp AS updated_at, expectedArrival AS expected_arrival, timeToLive AS time_to_live
FROM good_arrivals WHERE source.origin = 'topic' AND id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY operationType IS DISTINCT FROM 2 AND row_number() OVER (
    PARTITION BY id ORDER BY timestamp DESC, source.partition_id DESC, source.message_offset DESC) = 1
