WITH files AS (
    SELECT file_id, sensor, regexp_split_to_array(body, '\r?\n') AS lines, split(lines[1], ',') AS header
    FROM hotspot_files
    WHERE http_status = 200 AND list_has_all(header, ['latitude', 'longitude'])
), lines AS (
    SELECT file_id, sensor, header, generate_subscripts(lines, 1)::INT AS line_no, split(unnest(lines), ',') AS fields
    FROM files
)
SELECT file_id, line_no,
       nullif(try_cast(fields[list_position(header, 'latitude')] AS DOUBLE), 'NaN') AS latitude,
       nullif(try_cast(fields[list_position(header, 'longitude')] AS DOUBLE), 'NaN') AS longitude,
       nullif(try_cast(fields[list_position(header, 'brightness')] AS DOUBLE), 'NaN') AS brightness,
       nullif(try_cast(fields[list_position(header, 'frp')] AS DOUBLE), 'NaN') AS frp,
       try_cast(regexp_extract(fields[list_position(header, 'acq_date')], '^\d{4}-\d\d-\d\d$') AS DATE) AS acq_date,
       nullif(fields[list_position(header, 'confidence')], '') AS confidence,
       sensor AS source
FROM lines
WHERE line_no > 1 AND fields != ['']
