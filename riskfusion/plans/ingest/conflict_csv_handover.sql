SELECT nullif(event_id_cnty, '') AS event_id_cnty,
       event_date,
       nullif(COLUMNS('.*event_type|actor.|country'), '') AS '\0',
       nullif(latitude, 'NaN') AS latitude,
       nullif(longitude, 'NaN') AS longitude,
       fatalities,
       nullif(notes, '') AS notes
FROM conflict_events
