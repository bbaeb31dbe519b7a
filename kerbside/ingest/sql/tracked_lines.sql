-- The first 100 entries of each line listing, and the requests that its run made for each.
-- uses: response_elements
SELECT listed.*,
       (SELECT count(*) FROM feed_responses AS request
        WHERE request.feed IN ('arrivals', 'stops') AND request.run_id = listed.run_id
          AND request.line_id = listed.line_id) AS n_requests
FROM (SELECT response_id, pos, run_id, element ->> '$.id' AS line_id
      FROM response_elements WHERE feed = 'lines' AND pos < 100) AS listed
