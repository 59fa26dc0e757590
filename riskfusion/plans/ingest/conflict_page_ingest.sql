WITH pages AS (
    SELECT page_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS items
    FROM conflict_pages
    WHERE http_status = 200
), items AS (
    SELECT page_id, (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS item FROM pages
), typed AS (
    SELECT page_id, item_no,
           item ->> 'event_id_cnty' AS event_id_cnty,
           try_cast(regexp_extract(item ->> 'event_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS event_date,
           item ->> 'event_type' AS event_type,
           item ->> 'sub_event_type' AS sub_event_type,
           item ->> 'actor1' AS actor1,
           item ->> 'actor2' AS actor2,
           item ->> 'country' AS country,
           nullif(try_cast(item ->> 'latitude' AS DOUBLE), 'NaN') AS latitude,
           nullif(try_cast(item ->> 'longitude' AS DOUBLE), 'NaN') AS longitude,
           try_cast(regexp_extract(item ->> 'fatalities', '^\s*([-+]?\d+)(\.0*)?\s*$', 1) AS BIGINT) AS fatalities,
           item ->> 'notes' AS notes
    FROM items
)
SELECT *, coalesce(latitude BETWEEN 25 AND 27.5 AND longitude BETWEEN 55.5 AND 58, false) AS in_focus
FROM typed
WHERE year(event_date) = 2024 AND country IN ('Iran', 'United States', 'Yemen', 'Iraq', 'United Arab Emirates', 'Oman')
