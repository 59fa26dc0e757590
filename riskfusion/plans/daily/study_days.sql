-- Every day of the study period.
SELECT day::DATE AS fecha FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(day)
