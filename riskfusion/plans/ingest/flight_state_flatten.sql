WITH answers AS (
    SELECT request_id, fecha, region, CASE WHEN json_valid(body) THEN json_extract(body, '$.states[*]') END AS states
    FROM flight_responses
    WHERE http_status = 200
), states AS (
    SELECT request_id, (generate_subscripts(states, 1) - 1)::INT AS state_no, fecha, region, unnest(states) AS state
    FROM answers
)
SELECT request_id, state_no, fecha, region,
       state ->> 0 AS icao24,
       state ->> 1 AS callsign,
       state ->> 2 AS origin_country,
       try_cast(state ->> 3 AS BIGINT) AS time_position,
       try_cast(state ->> 4 AS BIGINT) AS last_contact,
       nullif(try_cast(state ->> 5 AS DOUBLE), 'NaN') AS longitude,
       nullif(try_cast(state ->> 6 AS DOUBLE), 'NaN') AS latitude,
       nullif(try_cast(state ->> 7 AS DOUBLE), 'NaN') AS baro_altitude,
       coalesce(lower(state ->> 8) = 'true', false) AS on_ground,
       nullif(try_cast(state ->> 9 AS DOUBLE), 'NaN') AS velocity,
       nullif(try_cast(state ->> 10 AS DOUBLE), 'NaN') AS true_track,
       nullif(try_cast(state ->> 11 AS DOUBLE), 'NaN') AS vertical_rate,
       try_cast(state ->> 12 AS INT[]) AS sensors,
       nullif(try_cast(state ->> 13 AS DOUBLE), 'NaN') AS geo_altitude,
       state ->> 14 AS squawk,
       CASE lower(state ->> 15) WHEN 'true' THEN true WHEN 'false' THEN false END AS spi,
       try_cast(state ->> 16 AS INT) AS position_source
FROM states
