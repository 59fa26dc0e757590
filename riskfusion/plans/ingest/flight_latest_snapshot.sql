-- uses: flight_state_flatten
SELECT * EXCLUDE (fecha, region)
FROM flight_state_flatten
WHERE (SELECT epoch_us(max(requested_at)) // 1000000 FROM flight_responses) - last_contact BETWEEN 0 AND 3600
  AND latitude BETWEEN 25 AND 27.5 AND longitude BETWEEN 55.5 AND 58
