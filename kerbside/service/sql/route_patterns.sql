-- The commonest list of stops of each line and direction.
-- uses: journey_stops
WITH chosen AS (
    SELECT line_id, direction, stops, count(*) AS n_matching,
           (sum(count(*)) OVER (PARTITION BY line_id, direction))::BIGINT AS n_journeys
    FROM journey_stops
    WHERE len(stops) >= 2 AND direction IN ('inbound', 'outbound')
    GROUP BY line_id, direction, stops
    QUALIFY row_number() OVER (PARTITION BY line_id, direction ORDER BY count(*) DESC, len(stops) DESC, stops) = 1
)
SELECT line_id, direction, generate_subscripts(stops, 1)::INT AS stop_no, unnest(stops) AS naptan_id,
       n_matching, n_journeys
FROM chosen
