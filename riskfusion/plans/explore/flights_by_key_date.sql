-- uses: flight_state_flatten, key_dates
SELECT fecha, count(*) AS n, coalesce(label, fecha::TEXT) AS label
FROM flight_state_flatten
LEFT JOIN key_dates USING (fecha)
GROUP BY ALL
