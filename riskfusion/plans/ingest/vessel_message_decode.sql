WITH messages AS (
    SELECT DISTINCT message_id, received_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM vessel_messages
), parts AS (
    SELECT message_id, received_at, document ->> 'MessageType' AS msg_type, document -> 'Metadata' AS metadata,
           CASE WHEN msg_type = 'PositionReport' THEN document -> '$.Message.PositionReport' END AS report,
           CASE WHEN msg_type = 'ShipStaticData' THEN document -> '$.Message.ShipStaticData' END AS ship
    FROM messages
)
SELECT message_id, received_at,
       try_cast(metadata ->> 'MMSI' AS BIGINT) AS mmsi,
       regexp_replace(coalesce(if(msg_type = 'PositionReport', metadata ->> 'ShipName', ship ->> 'Name'), ''),
                      '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS ship_name,
       try_cast(metadata ->> 'Latitude' AS DOUBLE) AS latitude,
       try_cast(metadata ->> 'Longitude' AS DOUBLE) AS longitude,
       try_cast(report ->> 'Sog' AS DOUBLE) AS sog,
       try_cast(report ->> 'Cog' AS DOUBLE) AS cog,
       try_cast(report ->> 'NavigationalStatus' AS INT) AS nav_status,
       msg_type,
       try_cast(ship ->> 'Type' AS INT) AS ship_type,
       CASE WHEN msg_type = 'ShipStaticData'
            THEN regexp_replace(coalesce(ship ->> 'Destination', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') END AS destination
FROM parts
WHERE msg_type IN ('PositionReport', 'ShipStaticData')
