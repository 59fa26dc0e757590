SELECT day::DATE AS fecha, strftime(day, '%Y%m%d000000')::BIGINT AS file_stamp
FROM generate_series(DATE '2024-04-01', DATE '2024-10-31', INTERVAL 1 DAY) AS days(day)
WHERE strftime(day, '%Y%m%d') NOT IN (
    SELECT left(date_added::TEXT, 8) FROM media_events WHERE len(date_added::TEXT) = 14
)
