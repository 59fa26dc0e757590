-- uses: flight_state_flatten, key_dates
WITH boxes(region, lat_min, lat_max, lon_min, lon_max) AS (
    VALUES ('hormuz', 25, 27.5, 55.5, 58), ('golfo', 23, 26, 50, 56)
), daytimes AS (
    SELECT *, epoch(fecha + INTERVAL 6 HOUR)::BIGINT AS begin_ts, epoch(fecha + INTERVAL 18 HOUR)::BIGINT AS end_ts
    FROM key_dates
)
SELECT request_id, state_no, daytimes.fecha, label, boxes.region, begin_ts, end_ts,
       seen.* EXCLUDE (request_id, state_no, fecha, region)
FROM flight_state_flatten AS seen
JOIN daytimes ON last_contact BETWEEN begin_ts AND end_ts
JOIN boxes ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
